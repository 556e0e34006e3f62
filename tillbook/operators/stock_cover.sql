WITH m AS (
  SELECT DISTINCT *, CAST(timezone('Europe/Chisinau', movement_datetime) AS DATE) AS day
  FROM stock_ledger WHERE stock_id IS NOT NULL AND movement_datetime IS NOT NULL
), l AS (
  SELECT stock_id, balance_after AS balance FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY movement_datetime DESC, movement_id DESC) AS n
    FROM m WHERE day <= DATE '${as_of}' AND balance_after IS NOT NULL) WHERE n = 1
), w AS (
  SELECT stock_id, sum(quantity) AS sold FROM m
  WHERE movement_type = 'balance' AND day BETWEEN DATE '${as_of}' - 6 AND DATE '${as_of}' GROUP BY ALL
), pos AS (
  SELECT DISTINCT s.stock_id, s.outlet_id, p.product_name FROM stocks s LEFT JOIN products p ON p.product_id = s.product_id
)
SELECT l.stock_id, outlet_id, product_name, balance, CAST(coalesce(sold, 0) AS DECIMAL(18,3)) AS sold_week,
       CASE WHEN sold > 0 THEN CAST(round_even(balance * 7 / sold, 1) AS DECIMAL(18,1)) END AS days_left
FROM l LEFT JOIN w ON w.stock_id = l.stock_id LEFT JOIN pos ON pos.stock_id = l.stock_id
