-- One row per valid snapshot and quote version: braced part set and first non-null attributes.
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
)
SELECT s.snapshot, s.quote_number, s.opportunity_number, s.version_number,
       '{' || array_to_string(s.parts, ', ') || '}' AS parts,
       f.status, f.owner, f.quantity, f.unit_price, f.description
FROM sets s JOIN firsts f ON s.snapshot = f.snapshot AND s.quote_number IS NOT DISTINCT FROM f.quote_number AND s.opportunity_number IS NOT DISTINCT FROM f.opportunity_number AND s.version_number IS NOT DISTINCT FROM f.version_number
