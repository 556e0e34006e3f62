WITH pos AS (SELECT DISTINCT stock_id, product_id FROM stocks WHERE product_id IS NOT NULL)
SELECT DISTINCT t.transaction_id, t.outlet_id, t.stock_id, p.product_id, p.product_unit
FROM outlet_transactions t JOIN pos ON t.stock_id = pos.stock_id JOIN products p ON p.product_id = pos.product_id
