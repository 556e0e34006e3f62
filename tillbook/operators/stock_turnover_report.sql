WITH m AS (
  SELECT DISTINCT *, CAST(date_trunc('month', timezone('Europe/Chisinau', movement_datetime)) AS DATE) AS month
  FROM stock_ledger WHERE stock_id IS NOT NULL AND movement_datetime IS NOT NULL
), t AS (
  SELECT stock_id, month,
         coalesce(sum(quantity) FILTER (movement_type = 'supply'), 0) AS supplied,
         coalesce(sum(quantity) FILTER (movement_type = 'return'), 0) AS returned,
         coalesce(sum(quantity) FILTER (movement_type = 'inventory'), 0) AS counted,
         coalesce(sum(quantity) FILTER (movement_type = 'balance'), 0) AS sold,
         coalesce(sum(quantity) FILTER (movement_type = 'write_off'), 0) AS written_off
  FROM m GROUP BY ALL
), b AS (
  SELECT stock_id, month, balance_after, row_number() OVER (
           PARTITION BY stock_id, month ORDER BY movement_datetime DESC, movement_id DESC) AS n
  FROM m WHERE balance_after IS NOT NULL
), c AS (
  SELECT t.*, (SELECT max_by(b.balance_after, b.month) FROM b WHERE b.n = 1 AND b.stock_id = t.stock_id
               AND b.month <= t.month) AS closing_balance,
         (SELECT max_by(b.balance_after, b.month) FROM b WHERE b.n = 1 AND b.stock_id = t.stock_id
               AND b.month < t.month) AS opening_balance
  FROM t
), pos AS (
  SELECT DISTINCT s.stock_id, s.outlet_id, p.product_name FROM stocks s LEFT JOIN products p ON p.product_id = s.product_id
)
SELECT month, c.stock_id, outlet_id, product_name, opening_balance, supplied, returned, counted, sold, written_off,
       closing_balance,
       closing_balance - (opening_balance + supplied + returned + counted - sold - written_off) AS unexplained
FROM c LEFT JOIN pos ON pos.stock_id = c.stock_id
