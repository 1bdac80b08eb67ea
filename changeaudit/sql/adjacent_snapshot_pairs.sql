-- Each valid snapshot with the previous valid one.
WITH m AS (
  SELECT snapshot, columns, list_contains(columns, 'status') AS has_status
  FROM snapshot_manifest
  WHERE list_contains(columns, 'quote_number') AND list_contains(columns, 'opportunity_number')
    AND list_contains(columns, 'version_number') AND list_contains(columns, 'part_number')
),
seq AS (
  SELECT lag(snapshot) OVER (ORDER BY snapshot) AS ts1, snapshot AS ts2,
         lag(has_status) OVER (ORDER BY snapshot) AS old_has, has_status AS new_has
  FROM m
),
pairs AS (SELECT * FROM seq WHERE ts1 IS NOT NULL)
SELECT ts1, ts2 FROM pairs
