-- Sales rows with trimmed ids and their quote attributes.
SELECT report_file, row_idx, regexp_replace(transaction_bsid, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS source_id, quote_number, owner, opportunity_number,
       version_number AS version
FROM key_report WHERE quote_classification = 'Sales'
