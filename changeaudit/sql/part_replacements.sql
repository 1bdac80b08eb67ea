-- Parts that leave quote versions as others join them, in two quote versions or more.
WITH seq AS (
  SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS before
  FROM snapshot_manifest
  WHERE list_has_all(columns, ['quote_number', 'opportunity_number', 'version_number', 'part_number'])
),
sets AS (
  SELECT seq.snapshot, before, {'q': quote_number, 'o': opportunity_number, 'v': version_number} AS quote,
         coalesce(list(DISTINCT part) FILTER (WHERE part IS NOT NULL), []) AS parts
  FROM (SELECT *, nullif(nullif(regexp_replace(part_number,
          '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), ''), 'nan') AS part
        FROM part_snapshots) JOIN seq USING (snapshot)
  GROUP BY ALL
),
moves AS (
  SELECT n.snapshot, n.quote, list_filter(o.parts, lambda p: NOT list_contains(n.parts, p)) AS gone,
         list_filter(n.parts, lambda p: NOT list_contains(o.parts, p)) AS come
  FROM sets n JOIN sets o ON o.snapshot = n.before AND o.quote IS NOT DISTINCT FROM n.quote
),
gone AS (SELECT snapshot, quote, unnest(gone) AS old_part, come FROM moves),
swaps AS (SELECT quote, old_part, unnest(come) AS new_part FROM gone),
removals AS (SELECT old_part, count(*) AS removals FROM gone GROUP BY old_part)
SELECT old_part, new_part, count(*) AS swaps, count(DISTINCT quote) AS quote_versions, any_value(removals) AS removals,
       count(*) / any_value(removals) AS share
FROM swaps JOIN removals USING (old_part)
GROUP BY old_part, new_part HAVING count(DISTINCT quote) >= 2
