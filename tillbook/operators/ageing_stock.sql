WITH m AS (
  SELECT DISTINCT stock_id, movement_id, movement_datetime AS t, movement_type AS kind, quantity, balance_after,
         CAST(timezone('Europe/Chisinau', movement_datetime) AS DATE) AS day,
         CASE WHEN movement_type IN ('supply', 'return', 'inventory') THEN quantity
              WHEN movement_type IN ('balance', 'write_off') THEN -quantity END AS signed
  FROM stock_ledger WHERE stock_id IS NOT NULL AND movement_datetime IS NOT NULL
    AND CAST(timezone('Europe/Chisinau', movement_datetime) AS DATE) <= DATE '${as_of}'
), c AS (
  SELECT *, sum(signed) OVER w AS moved, sum(greatest(signed, 0)) OVER w AS came, sum(greatest(-signed, 0)) OVER w AS went
  FROM m WHERE signed IS NOT NULL
  WINDOW w AS (PARTITION BY stock_id ORDER BY t, movement_id ROWS UNBOUNDED PRECEDING)
), o AS (
  SELECT stock_id, max(went) AS gone,
         greatest(coalesce(arg_min(balance_after - moved, (t, movement_id)) FILTER (balance_after IS NOT NULL), 0), 0) AS opening
  FROM c GROUP BY stock_id
), remaining AS (  -- of each delivery, the units numbered above all that went out
  SELECT c.stock_id, movement_id AS in_id, DATE '${as_of}' - day AS age_days,
         opening + came - greatest(opening + came - signed, gone) AS quantity,
         greatest(opening + came - signed - gone, 0) AS ahead
  FROM c JOIN o USING (stock_id) WHERE signed > 0 AND opening + came > gone
), pace AS (
  SELECT stock_id, sum(quantity) / 7.0 AS a_day FROM m
  WHERE kind = 'balance' AND day > DATE '${as_of}' - 7 GROUP BY stock_id
), s AS (
  SELECT remaining.*, greatest(coalesce(a_day, 0), 0) AS a_day FROM remaining LEFT JOIN pace USING (stock_id)
)
SELECT s.stock_id, in_id, pos.outlet_id, pos.product_name, CAST(age_days AS INTEGER) AS age_days,
       CAST(quantity AS DECIMAL(18,3)) AS quantity,
       CASE WHEN a_day > 0 THEN CAST(ahead + quantity AS DOUBLE) / a_day END AS days_to_sell,
       CAST(quantity AS DOUBLE) - least(greatest(a_day * greatest(30 - age_days, 0) - ahead, 0), quantity) AS at_risk
FROM s LEFT JOIN (
  SELECT DISTINCT stock_id, outlet_id, product_name FROM stocks LEFT JOIN products USING (product_id)
) pos USING (stock_id)
