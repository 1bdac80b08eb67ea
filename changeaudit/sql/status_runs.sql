-- Runs of consecutive status-bearing snapshots with an unchanged status per quote version.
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
firsts AS (
  SELECT snapshot, quote_number, opportunity_number, version_number,
         arg_min(status, row_idx) FILTER (WHERE status IS NOT NULL) AS status,
         arg_min(owner, row_idx) FILTER (WHERE owner IS NOT NULL) AS owner,
         arg_min(quantity, row_idx) FILTER (WHERE quantity IS NOT NULL) AS quantity,
         arg_min(unit_price, row_idx) FILTER (WHERE unit_price IS NOT NULL) AS unit_price,
         arg_min(description, row_idx) FILTER (WHERE description IS NOT NULL) AS description
  FROM l GROUP BY snapshot, quote_number, opportunity_number, version_number
),
s AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS sseq FROM m WHERE has_status),
st AS (SELECT f.*, s.sseq FROM firsts f JOIN s USING (snapshot)),
b AS (SELECT *, CASE WHEN lag(sseq) OVER w IS NULL OR sseq - lag(sseq) OVER w > 1
                      OR status IS DISTINCT FROM lag(status) OVER w THEN 1 ELSE 0 END AS brk
      FROM st WINDOW w AS (PARTITION BY quote_number, opportunity_number, version_number ORDER BY sseq)),
r AS (SELECT *, sum(brk) OVER (PARTITION BY quote_number, opportunity_number, version_number ORDER BY sseq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM b)
SELECT quote_number, opportunity_number, version_number, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot, any_value(status) AS status, count(*) AS snapshots
FROM r GROUP BY quote_number, opportunity_number, version_number, run
