WITH m AS (
  SELECT DISTINCT movement_id, outlet_id, stock_id, movement_datetime AS t, movement_type AS kind, quantity,
         CAST(timezone('Europe/Chisinau', movement_datetime) AS DATE) AS day
  FROM stock_ledger WHERE movement_type IN ('write_off', 'inventory') AND outlet_id IS NOT NULL AND stock_id IS NOT NULL
    AND movement_datetime IS NOT NULL AND quantity IS NOT NULL
), l AS (
  SELECT DISTINCT transaction_id, stock_id, transaction_datetime AS t, transaction_product_price AS price FROM outlet_transactions
  WHERE transaction_type = 'balance' AND transaction_product_price > 0 AND transaction_datetime IS NOT NULL
), p AS (
  SELECT m.movement_id, arg_max(l.price, (l.t, l.transaction_id)) AS price
  FROM m JOIN l ON l.stock_id = m.stock_id AND l.t <= m.t GROUP BY ALL
), r AS (
  SELECT outlet_id, CAST(date_trunc('month', day) AS DATE) AS month, sum(report_revenue) AS revenue FROM (
    SELECT DISTINCT *, CAST(timezone('Europe/Chisinau', report_datetime) AS DATE) AS day FROM reports)
  WHERE day <= DATE '${as_of}' GROUP BY ALL
), s AS (
  SELECT outlet_id, CAST(date_trunc('month', day) AS DATE) AS month,
         coalesce(sum(price * quantity) FILTER (kind = 'write_off'), 0) AS written_off,
         coalesce(sum(-price * quantity) FILTER (kind = 'inventory'), 0) AS missing,
         count(*) FILTER (price IS NULL) AS unpriced
  FROM m LEFT JOIN p USING (movement_id) WHERE day <= DATE '${as_of}' GROUP BY ALL
)
SELECT s.outlet_id, s.month, CAST(written_off AS DECIMAL(38,5)) AS written_off, CAST(missing AS DECIMAL(38,5)) AS missing, unpriced,
       CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS reported_revenue,
       CASE WHEN revenue > 0 THEN CAST(round_even((written_off + missing) * 100 / revenue, 2) AS DECIMAL(18,2)) END AS loss_pct
FROM s LEFT JOIN r ON r.outlet_id = s.outlet_id AND r.month = s.month
