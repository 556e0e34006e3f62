WITH t AS (SELECT DISTINCT transaction_id, outlet_id, stock_id, transaction_product_price, product_qty
  FROM outlet_transactions WHERE transaction_type = 'balance'
), pos AS (SELECT DISTINCT stock_id, product_id FROM stocks
), tagged AS (
  SELECT t.*, CASE WHEN pos.stock_id IS NULL THEN 'no_stock'
                   WHEN pos.product_id IS NULL OR pos.product_id NOT IN (SELECT product_id FROM products) THEN 'no_product' END AS reason
  FROM t LEFT JOIN pos ON t.stock_id = pos.stock_id
)
SELECT outlet_id, reason, count(*) AS lines,
  CAST(coalesce(sum(transaction_product_price * product_qty), 0) AS DECIMAL(38,5)) AS revenue
FROM tagged WHERE reason IS NOT NULL GROUP BY ALL
