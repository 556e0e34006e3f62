WITH t AS (
  SELECT DISTINCT transaction_id, outlet_id, stock_id, transaction_datetime,
         CAST(timezone('Europe/Chisinau', transaction_datetime) AS DATE) AS local_date, transaction_type,
         transaction_product_name, transaction_product_price, product_qty, balance_after
  FROM outlet_transactions
)
SELECT * FROM t WHERE outlet_id IS NOT NULL AND stock_id IS NOT NULL AND transaction_datetime IS NOT NULL
  AND transaction_type IS NOT NULL AND local_date >= DATE '2000-01-01' AND local_date <= DATE '${as_of}'
