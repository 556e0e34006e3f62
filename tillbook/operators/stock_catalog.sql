WITH s AS (SELECT DISTINCT stock_id, outlet_id, product_id FROM stocks)
SELECT s.stock_id, s.outlet_id, s.product_id, p.product_name, p.product_unit, p.product_id IS NOT NULL AS in_catalog
FROM s LEFT JOIN products p ON p.product_id = s.product_id
