-- All lines with columns a file lacks set to null.
SELECT p.snapshot, p.row_idx,
       CASE WHEN m.columns IS NULL OR list_contains(m.columns, 'quote_number') THEN p.quote_number END AS quote_number, CASE WHEN m.columns IS NULL OR list_contains(m.columns, 'opportunity_number') THEN p.opportunity_number END AS opportunity_number, CASE WHEN m.columns IS NULL OR list_contains(m.columns, 'version_number') THEN p.version_number END AS version_number, CASE WHEN m.columns IS NULL OR list_contains(m.columns, 'part_number') THEN p.part_number END AS part_number, CASE WHEN m.columns IS NULL OR list_contains(m.columns, 'status') THEN p.status END AS status, CASE WHEN m.columns IS NULL OR list_contains(m.columns, 'owner') THEN p.owner END AS owner, CASE WHEN m.columns IS NULL OR list_contains(m.columns, 'quantity') THEN p.quantity END AS quantity, CASE WHEN m.columns IS NULL OR list_contains(m.columns, 'unit_price') THEN p.unit_price END AS unit_price, CASE WHEN m.columns IS NULL OR list_contains(m.columns, 'description') THEN p.description END AS description
FROM part_snapshots p LEFT JOIN snapshot_manifest m USING (snapshot)
