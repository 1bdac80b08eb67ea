-- Rows, partless rows, keys and rows with a missing id per manifest snapshot.
WITH prof AS (
  SELECT snapshot, count(*) AS rows,
         count(*) FILTER (WHERE nullif(nullif(regexp_replace(part_number, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), ''), 'nan') IS NULL) AS no_part_rows,
         count(DISTINCT row(quote_number, opportunity_number, version_number)) AS keys,
         count(*) FILTER (WHERE quote_number IS NULL OR opportunity_number IS NULL OR version_number IS NULL) AS null_id_rows
  FROM part_snapshots GROUP BY snapshot)
SELECT m.snapshot, coalesce(rows, 0) AS rows, coalesce(no_part_rows, 0) AS no_part_rows,
       coalesce(keys, 0) AS keys, coalesce(null_id_rows, 0) AS null_id_rows,
       list_contains(columns, 'quote_number') AND list_contains(columns, 'opportunity_number')
         AND list_contains(columns, 'version_number') AND list_contains(columns, 'part_number') AS valid
FROM snapshot_manifest m LEFT JOIN prof USING (snapshot)
