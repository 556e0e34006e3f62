WITH pos AS (
  SELECT DISTINCT stock_id, product_id FROM stocks
), l AS (
  SELECT DISTINCT t.transaction_id, t.outlet_id, product_id, t.transaction_product_price * t.product_qty AS revenue,
         CAST(timezone('Europe/Chisinau', t.transaction_datetime) AS DATE) AS day
  FROM outlet_transactions t JOIN pos USING (stock_id) JOIN products USING (product_id)
  WHERE t.transaction_type = 'balance' AND t.outlet_id IS NOT NULL AND t.transaction_datetime IS NOT NULL
), m AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, outlet_id, product_id, product_id AS product, revenue
  FROM l WHERE day <= DATE '${as_of}'
)
SELECT month, outlet_id, product_id, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,5)) AS revenue, count(*) AS lines,
       count(DISTINCT product) AS products_sold
FROM m GROUP BY CUBE (month, outlet_id, product_id) HAVING count(*) > 0
