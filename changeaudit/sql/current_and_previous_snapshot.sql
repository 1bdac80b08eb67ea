-- Lines of the newest and the previous snapshot by name.
WITH r AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot DESC) AS rn FROM snapshot_manifest)
SELECT CASE WHEN r.rn = 1 THEN 'current' ELSE 'previous' END AS role, p.snapshot, p.row_idx,
       p.quote_number, p.opportunity_number, p.version_number, p.part_number, p.status
FROM part_snapshots p JOIN r ON p.snapshot = r.snapshot AND r.rn <= 2
