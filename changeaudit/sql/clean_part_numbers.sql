-- Cleaned part number of each line of a valid snapshot.
WITH m AS (
  SELECT snapshot, columns, list_contains(columns, 'status') AS has_status
  FROM snapshot_manifest
  WHERE list_contains(columns, 'quote_number') AND list_contains(columns, 'opportunity_number')
    AND list_contains(columns, 'version_number') AND list_contains(columns, 'part_number')
)
SELECT p.snapshot, p.row_idx, nullif(nullif(regexp_replace(p.part_number, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), ''), 'nan') AS part_number
FROM part_snapshots p JOIN m USING (snapshot)
