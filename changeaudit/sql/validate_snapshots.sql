-- Required id and part columns missing from each archived file.
SELECT snapshot, len(missing) = 0 AS valid, missing FROM (
  SELECT snapshot, list_filter(['quote_number', 'opportunity_number', 'version_number', 'part_number'],
                               lambda x: NOT list_contains(columns, x)) AS missing
  FROM snapshot_manifest)
