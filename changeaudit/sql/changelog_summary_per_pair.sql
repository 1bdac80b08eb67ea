-- Change counts per adjacent pair, zeros included.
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
pairs AS (SELECT * FROM seq WHERE ts1 IS NOT NULL),
c AS (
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
pairs AS (SELECT * FROM seq WHERE ts1 IS NOT NULL),
l AS (
  SELECT p.snapshot, p.row_idx, p.quote_number AS q, p.opportunity_number AS o, p.version_number AS v,
         CASE WHEN list_contains(m.columns, 'status') THEN p.status END AS status,
         nullif(nullif(regexp_replace(p.part_number,
           '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), ''), 'nan') AS part
  FROM part_snapshots p JOIN m USING (snapshot)
),
old AS (SELECT pairs.ts1, pairs.ts2, l.* FROM l JOIN pairs ON l.snapshot = pairs.ts1),
new AS (SELECT pairs.ts1, pairs.ts2, l.* FROM l JOIN pairs ON l.snapshot = pairs.ts2),
st AS (
  SELECT ts1, ts2, q, o, v,
         arg_min(status, row_idx) FILTER (WHERE side = 'old' AND status IS NOT NULL) AS old_status,
         arg_min(status, row_idx) FILTER (WHERE side = 'new' AND status IS NOT NULL) AS new_status
  FROM (SELECT *, 'old' AS side FROM old UNION ALL SELECT *, 'new' AS side FROM new)
  GROUP BY ts1, ts2, q, o, v
),
ch AS (
  SELECT *, 'Removed' AS t FROM (
    SELECT ts1, ts2, q, o, v, part FROM old WHERE part IS NOT NULL
    EXCEPT SELECT ts1, ts2, q, o, v, part FROM new)
  UNION ALL
  SELECT *, 'Added' AS t FROM (
    SELECT ts1, ts2, q, o, v, part FROM new WHERE part IS NOT NULL
    EXCEPT SELECT ts1, ts2, q, o, v, part FROM old)
)
SELECT ch.ts1, ch.ts2, ch.q AS quote_number, ch.o AS opportunity_number, ch.v AS version_number,
       ch.t AS change_type, ch.part AS part_number, CAST(NULL AS VARCHAR) AS details,
       st.old_status, st.new_status
FROM ch JOIN st ON ch.ts2 = st.ts2 AND ch.q IS NOT DISTINCT FROM st.q
 AND ch.o IS NOT DISTINCT FROM st.o AND ch.v IS NOT DISTINCT FROM st.v
UNION ALL
SELECT st.ts1, st.ts2, st.q, st.o, st.v, 'Status Changed', NULL, 'Status Changed', st.old_status, st.new_status
FROM st JOIN pairs ON st.ts2 = pairs.ts2
WHERE pairs.old_has AND pairs.new_has AND st.old_status IS DISTINCT FROM st.new_status
)
SELECT pairs.ts1, pairs.ts2,
       count(c.ts2) FILTER (WHERE c.change_type = 'Added') AS added,
       count(c.ts2) FILTER (WHERE c.change_type = 'Removed') AS removed,
       count(c.ts2) FILTER (WHERE c.change_type = 'Status Changed') AS status_changed,
       count(DISTINCT CASE WHEN c.ts2 IS NOT NULL THEN row(c.quote_number, c.opportunity_number, c.version_number) END) AS keys_changed
FROM pairs LEFT JOIN c ON pairs.ts2 = c.ts2
GROUP BY pairs.ts1, pairs.ts2
