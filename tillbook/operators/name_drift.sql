WITH pos AS (
  SELECT DISTINCT stock_id, product_id FROM stocks WHERE product_id IS NOT NULL
), sl AS (
  SELECT DISTINCT t.transaction_id, t.outlet_id, t.transaction_datetime, t.transaction_type,
         t.transaction_product_name, t.transaction_product_price, t.product_qty, p.product_unit, p.product_id, p.product_name,
         t.balance_after, CAST(timezone('Europe/Chisinau', t.transaction_datetime) AS DATE) AS local_date
  FROM outlet_transactions t
  JOIN pos ON t.stock_id = pos.stock_id
  JOIN products p ON p.product_id = pos.product_id
  WHERE t.transaction_type = 'balance' AND t.outlet_id IS NOT NULL
)
SELECT product_id, product_name AS catalog_name, transaction_product_name AS line_name, count(*) AS lines
FROM sl WHERE transaction_product_name IS NULL OR transaction_product_name <> product_name GROUP BY ALL
