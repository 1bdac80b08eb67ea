-- Keys of each adjacent pair on the union of both sides, with part sets and statuses.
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
sets AS (
  SELECT snapshot, quote_number, opportunity_number, version_number,
         coalesce(list_sort(array_agg(DISTINCT part_number) FILTER (WHERE part_number IS NOT NULL)), []::VARCHAR[]) AS parts
  FROM l GROUP BY snapshot, quote_number, opportunity_number, version_number
),
firsts AS (
  SELECT snapshot, quote_number, opportunity_number, version_number,
         arg_min(status, row_idx) FILTER (WHERE status IS NOT NULL) AS status,
         arg_min(owner, row_idx) FILTER (WHERE owner IS NOT NULL) AS owner,
         arg_min(quantity, row_idx) FILTER (WHERE quantity IS NOT NULL) AS quantity,
         arg_min(unit_price, row_idx) FILTER (WHERE unit_price IS NOT NULL) AS unit_price,
         arg_min(description, row_idx) FILTER (WHERE description IS NOT NULL) AS description
  FROM l GROUP BY snapshot, quote_number, opportunity_number, version_number
),
k AS (SELECT DISTINCT pairs.ts1, pairs.ts2, l.quote_number, l.opportunity_number, l.version_number
      FROM l JOIN pairs ON l.snapshot = pairs.ts1 OR l.snapshot = pairs.ts2)
SELECT k.ts1, k.ts2, k.quote_number, k.opportunity_number, k.version_number,
       coalesce(so.parts, []::VARCHAR[]) AS old_parts, coalesce(sn.parts, []::VARCHAR[]) AS new_parts,
       fo.status AS old_status, fn.status AS new_status,
       so.snapshot IS NOT NULL AS in_old, sn.snapshot IS NOT NULL AS in_new
FROM k
LEFT JOIN sets so ON so.snapshot = k.ts1 AND so.quote_number IS NOT DISTINCT FROM k.quote_number AND so.opportunity_number IS NOT DISTINCT FROM k.opportunity_number AND so.version_number IS NOT DISTINCT FROM k.version_number
LEFT JOIN sets sn ON sn.snapshot = k.ts2 AND sn.quote_number IS NOT DISTINCT FROM k.quote_number AND sn.opportunity_number IS NOT DISTINCT FROM k.opportunity_number AND sn.version_number IS NOT DISTINCT FROM k.version_number
LEFT JOIN firsts fo ON fo.snapshot = k.ts1 AND fo.quote_number IS NOT DISTINCT FROM k.quote_number AND fo.opportunity_number IS NOT DISTINCT FROM k.opportunity_number AND fo.version_number IS NOT DISTINCT FROM k.version_number
LEFT JOIN firsts fn ON fn.snapshot = k.ts2 AND fn.quote_number IS NOT DISTINCT FROM k.quote_number AND fn.opportunity_number IS NOT DISTINCT FROM k.opportunity_number AND fn.version_number IS NOT DISTINCT FROM k.version_number
