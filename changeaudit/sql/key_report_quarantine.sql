-- Rows of the newest key report the lookup does not use, with the reason.
WITH newest AS (SELECT path FROM report_files ORDER BY modified_at DESC, path DESC LIMIT 1),
r AS (SELECT k.*, regexp_replace(transaction_bsid, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS sid FROM key_report k JOIN newest ON k.report_file = newest.path),
w AS (SELECT sid, max(row_idx) AS win FROM r
      WHERE quote_classification = 'Sales' AND sid IS NOT NULL AND sid <> '' GROUP BY sid)
SELECT report_file, row_idx, transaction_bsid, reason FROM (
  SELECT r.report_file, r.row_idx, r.transaction_bsid,
         CASE WHEN quote_classification IS DISTINCT FROM 'Sales' THEN 'not_sales'
              WHEN r.sid IS NULL OR r.sid = '' THEN 'null_id'
              WHEN r.row_idx < w.win THEN 'superseded' END AS reason
  FROM r LEFT JOIN w ON r.sid = w.sid)
WHERE reason IS NOT NULL
