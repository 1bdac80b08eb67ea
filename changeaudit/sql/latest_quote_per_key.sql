-- Last Sales row per report and trimmed id.
WITH p AS (
  SELECT report_file, row_idx, regexp_replace(transaction_bsid, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS source_id, quote_number, owner, opportunity_number,
         version_number AS version
  FROM key_report WHERE quote_classification = 'Sales')
SELECT report_file, source_id, row_idx, quote_number, owner, opportunity_number, version FROM p
WHERE source_id IS NOT NULL AND source_id <> ''
QUALIFY row_number() OVER (PARTITION BY report_file, source_id ORDER BY row_idx DESC) = 1
