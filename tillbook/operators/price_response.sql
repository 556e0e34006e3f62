WITH pos AS (
  SELECT DISTINCT stock_id, product_id FROM stocks
), l AS (
  SELECT DISTINCT t.transaction_id, t.outlet_id, product_id, t.transaction_product_price AS price, t.product_qty AS quantity,
         CAST(timezone('Europe/Chisinau', t.transaction_datetime) AS DATE) AS day
  FROM outlet_transactions t JOIN pos USING (stock_id) JOIN products USING (product_id)
  WHERE t.transaction_type = 'balance' AND t.outlet_id IS NOT NULL AND t.transaction_datetime IS NOT NULL
    AND t.product_qty IS NOT NULL AND t.transaction_product_price > 0
), w AS (
  SELECT outlet_id, product_id, date_trunc('week', day) AS week, any_value(price) AS price, sum(quantity) AS quantity
  FROM l WHERE day <= DATE '${as_of}' GROUP BY ALL HAVING count(DISTINCT price) = 1 AND sum(quantity) > 0
), v AS (
  SELECT outlet_id, product_id FROM w GROUP BY ALL HAVING count(DISTINCT price) > 1
), c AS (
  SELECT outlet_id, product_id, ln(price) - avg(ln(price)) OVER k AS x, ln(quantity) - avg(ln(quantity)) OVER k AS y
  FROM w JOIN v USING (outlet_id, product_id) WINDOW k AS (PARTITION BY outlet_id, product_id)
), e AS (
  SELECT product_id, sum(x * y) / sum(x * x) AS elasticity, sum(x * x) AS xx, count(*) AS weeks, count(DISTINCT outlet_id) AS outlets
  FROM c GROUP BY ALL
)
SELECT e.product_id, elasticity,
       CASE WHEN weeks - outlets - 1 > 0 THEN sqrt(sum((y - elasticity * x) ** 2) / ((weeks - outlets - 1) * xx)) END AS std_error,
       weeks, outlets
FROM e JOIN c USING (product_id) GROUP BY e.product_id, elasticity, xx, weeks, outlets
