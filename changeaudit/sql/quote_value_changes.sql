-- Value of each quote version in neighbouring snapshots with prices, by parts only in the old, only in the new, and in both.
WITH seq AS (
  SELECT snapshot AS ts2, lag(snapshot) OVER (ORDER BY snapshot) AS ts1 FROM snapshot_manifest
  WHERE list_has_all(columns, ['quote_number', 'opportunity_number', 'version_number', 'part_number', 'quantity', 'unit_price'])
), amounts AS (
  SELECT snapshot, quote_number AS q, opportunity_number AS o, version_number AS v,
    nullif(nullif(regexp_replace(part_number, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), ''), 'nan') AS part,
    CASE WHEN isnan(quantity) OR isnan(unit_price) THEN 0 ELSE coalesce(quantity * unit_price, 0) END AS amount
  FROM part_snapshots
), sides AS (
  SELECT ts1, ts2, q, o, v, part, amount AS old, 0.0 AS new, true AS is_old FROM amounts JOIN seq ON snapshot = ts1
  UNION ALL
  SELECT ts1, ts2, q, o, v, part, 0.0, amount, false FROM amounts JOIN seq ON snapshot = ts2 WHERE ts1 IS NOT NULL
), parts AS (
  SELECT ts1, ts2, q, o, v, part, sum(old) AS old, sum(new) AS new,
    part IS NOT NULL AS named, bool_or(is_old) AND bool_or(NOT is_old) AS kept
  FROM sides GROUP BY ALL
)
SELECT ts1, ts2, q AS quote_number, o AS opportunity_number, v AS version_number, sum(old) AS old_value, sum(new) AS new_value,
  coalesce(sum(old) FILTER (named AND NOT kept), 0) AS removed_value, coalesce(sum(new) FILTER (named AND NOT kept), 0) AS added_value,
  coalesce(sum(old) FILTER (named AND kept), 0) AS kept_old_value, coalesce(sum(new) FILTER (named AND kept), 0) AS kept_new_value
FROM parts GROUP BY ts1, ts2, q, o, v
