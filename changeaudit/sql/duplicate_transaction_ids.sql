-- Ids occurring more than once in the newest key report.
WITH newest AS (SELECT path FROM report_files ORDER BY modified_at DESC, path DESC LIMIT 1),
r AS (SELECT k.*, regexp_replace(transaction_bsid, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS sid FROM key_report k JOIN newest ON k.report_file = newest.path)
SELECT sid AS source_id, count(*) AS rows,
       count(DISTINCT row(quote_classification, quote_number, owner, opportunity_number, version_number)) AS variants,
       max(row_idx) AS winner_row_idx
FROM r WHERE sid IS NOT NULL AND sid <> '' GROUP BY sid HAVING count(*) >= 2
