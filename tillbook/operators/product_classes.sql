WITH l AS (
  SELECT DISTINCT t.transaction_id, t.outlet_id, s.product_id, t.product_qty AS quantity,
         t.transaction_product_price * t.product_qty AS revenue,
         (DATE '${as_of}' - CAST(timezone('Europe/Chisinau', t.transaction_datetime) AS DATE)) // 7 AS week
  FROM outlet_transactions t JOIN (SELECT DISTINCT stock_id, product_id FROM stocks) s USING (stock_id)
  JOIN products USING (product_id)
  WHERE t.transaction_type = 'balance' AND t.outlet_id IS NOT NULL
    AND CAST(timezone('Europe/Chisinau', t.transaction_datetime) AS DATE) BETWEEN DATE '${as_of}' - 83 AND DATE '${as_of}'
), w AS (
  SELECT outlet_id, product_id, week, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(quantity), 0) AS quantity
  FROM l GROUP BY ALL
), p AS (
  SELECT outlet_id, product_id, sum(revenue) AS revenue, CAST(sum(quantity) AS DOUBLE) / 12 AS mean,
         CAST(sum(CAST(quantity AS DECIMAL(18,3)) * CAST(quantity AS DECIMAL(18,3))) AS DOUBLE) / 12 AS square
  FROM w GROUP BY ALL
), r AS (
  SELECT *, greatest(revenue, 0) AS earned, sum(greatest(revenue, 0)) OVER (PARTITION BY outlet_id) AS total,
         sum(greatest(revenue, 0)) OVER (PARTITION BY outlet_id ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS so_far
  FROM p
), v AS (
  SELECT *, CASE WHEN mean > 0 THEN sqrt(greatest(square - mean * mean, 0)) / mean END AS variation FROM r
)
SELECT outlet_id, product_id, CAST(revenue AS DECIMAL(38,5)) AS revenue,
       CASE WHEN earned > 0 AND 100 * (so_far - earned) / total < 80 THEN 'A'
            WHEN earned > 0 AND 100 * (so_far - earned) / total < 95 THEN 'B' ELSE 'C' END AS value_class,
       variation,
       CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1.0 THEN 'Y' ELSE 'Z' END AS demand_class
FROM v
