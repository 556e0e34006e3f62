WITH pos AS (
  SELECT DISTINCT stock_id, product_id, outlet_id FROM stocks
), l AS (
  SELECT DISTINCT t.transaction_id, t.outlet_id, t.stock_id, t.transaction_datetime AS t, t.product_qty AS q,
         t.transaction_product_price AS price, CAST(timezone('Europe/Chisinau', t.transaction_datetime) AS DATE) AS day
  FROM outlet_transactions t JOIN pos USING (stock_id) JOIN products USING (product_id)
  WHERE t.transaction_type = 'balance' AND t.outlet_id IS NOT NULL AND t.transaction_datetime IS NOT NULL
), ll AS (
  SELECT * FROM l WHERE day <= DATE '${as_of}'
), d AS (
  SELECT outlet_id, day, min(t) AS a, max(t) AS b FROM ll GROUP BY ALL
), m AS (
  SELECT DISTINCT stock_id, movement_id, movement_datetime AS t, balance_after FROM stock_ledger
  WHERE stock_id IS NOT NULL AND movement_datetime IS NOT NULL AND balance_after IS NOT NULL
    AND CAST(timezone('Europe/Chisinau', movement_datetime) AS DATE) <= DATE '${as_of}'
), e AS (
  SELECT stock_id, t AS a, until AS b FROM (
    SELECT *, coalesce(lead(t) OVER (PARTITION BY stock_id ORDER BY t, movement_id), TIMESTAMPTZ '2300-01-01 00:00:00+00') AS until FROM m)
  WHERE balance_after <= 0
), gone AS (
  SELECT e.stock_id, d.outlet_id, d.day, sum(epoch_us(least(e.b, d.b)) - epoch_us(greatest(e.a, d.a))) / 3.6e9 AS hours
  FROM e JOIN pos USING (stock_id) JOIN d ON d.outlet_id = pos.outlet_id AND e.a < d.b AND d.a < e.b AND d.a < d.b AND e.a < e.b
  GROUP BY ALL
), sold AS (
  SELECT ll.stock_id, sum(q) AS quantity, sum(q * price) AS revenue
  FROM ll LEFT JOIN e ON e.stock_id = ll.stock_id AND e.a <= ll.t AND ll.t < e.b
  WHERE e.stock_id IS NULL GROUP BY ALL
), whole AS (
  SELECT outlet_id, sum(epoch_us(b) - epoch_us(a)) / 3.6e9 AS hours FROM d GROUP BY ALL
), pace AS (
  SELECT g.stock_id, greatest(coalesce(any_value(quantity), 0), 0) / h AS quantity,
         greatest(coalesce(any_value(revenue), 0), 0) / h AS revenue
  FROM (SELECT stock_id, any_value(w.hours) - sum(gone.hours) AS h FROM gone JOIN whole w USING (outlet_id) GROUP BY ALL) g
  LEFT JOIN sold USING (stock_id) WHERE h > 1e-9 GROUP BY g.stock_id, h
)
SELECT gone.stock_id, day AS local_date, outlet_id, hours AS empty_hours, hours * quantity AS lost_quantity, hours * revenue AS lost_revenue
FROM gone LEFT JOIN pace USING (stock_id)
