-- Rows of the newest landed key report.
WITH newest AS (SELECT path FROM report_files ORDER BY modified_at DESC, path DESC LIMIT 1)
SELECT k.* FROM key_report k JOIN newest ON k.report_file = newest.path
