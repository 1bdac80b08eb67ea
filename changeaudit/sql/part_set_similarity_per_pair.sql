-- Parts kept per quote version between adjacent snapshots, with their Jaccard ratio.
WITH m AS (
  SELECT snapshot, columns, list_contains(columns, 'status') AS has_status
  FROM snapshot_manifest
  WHERE list_contains(columns, 'quote_number') AND list_contains(columns, 'opportunity_number')
    AND list_contains(columns, 'version_number') AND list_contains(columns, 'part_number')
),
l AS (
  SELECT p.snapshot, p.row_idx, p.quote_number, p.opportunity_number, p.version_number,
         nullif(nullif(regexp_replace(p.part_number, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), ''), 'nan') AS part_number,
         CASE WHEN list_contains(m.columns, 'status') THEN p.status END AS status, CASE WHEN list_contains(m.columns, 'owner') THEN p.owner END AS owner,
         CASE WHEN isnan(CASE WHEN list_contains(m.columns, 'quantity') THEN p.quantity END) THEN NULL ELSE CASE WHEN list_contains(m.columns, 'quantity') THEN p.quantity END END AS quantity,
         CASE WHEN isnan(CASE WHEN list_contains(m.columns, 'unit_price') THEN p.unit_price END) THEN NULL ELSE CASE WHEN list_contains(m.columns, 'unit_price') THEN p.unit_price END END AS unit_price,
         CASE WHEN list_contains(m.columns, 'description') THEN p.description END AS description
  FROM part_snapshots p JOIN m USING (snapshot)
),
seq AS (
  SELECT lag(snapshot) OVER (ORDER BY snapshot) AS ts1, snapshot AS ts2,
         lag(has_status) OVER (ORDER BY snapshot) AS old_has, has_status AS new_has
  FROM m
),
pairs AS (SELECT * FROM seq WHERE ts1 IS NOT NULL),
sides AS (
  SELECT pairs.ts1, pairs.ts2, l.quote_number, l.opportunity_number, l.version_number, l.part_number,
         bool_or(l.snapshot = pairs.ts1) AS in_old, bool_or(l.snapshot = pairs.ts2) AS in_new
  FROM l JOIN pairs ON l.snapshot = pairs.ts1 OR l.snapshot = pairs.ts2
  WHERE l.part_number IS NOT NULL
  GROUP BY ALL
)
SELECT ts1, ts2, quote_number, opportunity_number, version_number,
       count(*) FILTER (WHERE in_old) AS old_parts, count(*) FILTER (WHERE in_new) AS new_parts,
       count(*) FILTER (WHERE in_old AND in_new) AS kept_parts, count(*) AS union_parts,
       (count(*) FILTER (WHERE in_old AND in_new)) / count(*) AS jaccard
FROM sides GROUP BY ts1, ts2, quote_number, opportunity_number, version_number
