-- Runs of consecutive key reports in which a transaction id has the same quote values.
WITH reports AS (
  SELECT path, modified_at, row_number() OVER (ORDER BY modified_at, path) AS n FROM report_files
), latest AS (
  SELECT report_file, regexp_replace(transaction_bsid, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS source_id,
    arg_max(struct_pack(q := quote_number, w := owner, o := opportunity_number, v := version_number), row_idx) AS val
  FROM key_report WHERE quote_classification = 'Sales' GROUP BY ALL
), present AS (
  SELECT source_id, val, path, modified_at, n,
    n - row_number() OVER (PARTITION BY source_id, val ORDER BY n) AS island
  FROM latest JOIN reports ON report_file = path WHERE source_id <> ''
)
SELECT source_id, val.q AS quote_number, val.w AS owner, val.o AS opportunity_number, val.v AS version,
  arg_min(p.path, p.n) AS first_report, arg_max(p.path, p.n) AS last_report, min(p.modified_at) AS valid_from,
  (SELECT modified_at FROM reports r WHERE r.n = max(p.n) + 1) AS valid_to
FROM present p GROUP BY source_id, val, island
