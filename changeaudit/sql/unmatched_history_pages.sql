-- Page files whose id has no lookup row, and whether the id is in the newest report.
WITH newest AS (SELECT path FROM report_files ORDER BY modified_at DESC, path DESC LIMIT 1),
lookup AS (
  SELECT source_id, quote_number, owner, opportunity_number, version FROM (
    SELECT regexp_replace(transaction_bsid, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS source_id, row_idx, quote_number, owner, opportunity_number,
           version_number AS version
    FROM key_report k JOIN newest ON k.report_file = newest.path
    WHERE quote_classification = 'Sales')
  WHERE source_id IS NOT NULL AND source_id <> ''
  QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY row_idx DESC) = 1),
pg AS (
  SELECT path, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS source_id, modified_at
  FROM history_pages WHERE suffix(path, '.htm') OR suffix(path, '.html')),
ids AS (SELECT DISTINCT regexp_replace(transaction_bsid, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS sid FROM key_report k JOIN newest ON k.report_file = newest.path)
SELECT path, source_id, source_id IN (SELECT sid FROM ids WHERE sid IS NOT NULL) AS in_report
FROM pg WHERE source_id NOT IN (SELECT source_id FROM lookup)
