-- Lines of the most recently landed snapshot, as archived under its label.
SELECT p.* FROM part_snapshots p
WHERE p.snapshot = (SELECT snapshot FROM snapshot_manifest ORDER BY landed_at DESC, snapshot DESC LIMIT 1)
