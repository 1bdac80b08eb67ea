-- Quantity and unit price with NaN made null.
SELECT snapshot, row_idx,
       CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity,
       CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price
FROM part_snapshots
