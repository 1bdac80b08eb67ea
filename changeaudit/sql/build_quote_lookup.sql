-- The transaction-to-quote lookup of the newest key report.
WITH newest AS (SELECT path FROM report_files ORDER BY modified_at DESC, path DESC LIMIT 1),
lookup AS (
  SELECT source_id, quote_number, owner, opportunity_number, version FROM (
    SELECT regexp_replace(transaction_bsid, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS source_id, row_idx, quote_number, owner, opportunity_number,
           version_number AS version
    FROM key_report k JOIN newest ON k.report_file = newest.path
    WHERE quote_classification = 'Sales')
  WHERE source_id IS NOT NULL AND source_id <> ''
  QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY row_idx DESC) = 1)
SELECT * FROM lookup
