-- Runs of consecutive valid snapshots in which a quote version holds a part.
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
s AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS seq FROM m),
pr AS (SELECT DISTINCT l.snapshot, quote_number, opportunity_number, version_number, part_number, s.seq FROM l JOIN s USING (snapshot) WHERE part_number IS NOT NULL),
g AS (SELECT *, seq - row_number() OVER (PARTITION BY quote_number, opportunity_number, version_number, part_number ORDER BY seq) AS grp FROM pr)
SELECT quote_number, opportunity_number, version_number, part_number, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot, count(*) AS snapshots
FROM g GROUP BY quote_number, opportunity_number, version_number, part_number, grp
