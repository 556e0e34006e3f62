WITH m AS (
  SELECT DISTINCT * FROM stock_ledger WHERE stock_id IS NOT NULL AND movement_datetime IS NOT NULL
), s AS (
  SELECT *, CASE WHEN movement_type IN ('supply', 'return', 'inventory') THEN quantity
                 WHEN movement_type IN ('balance', 'write_off') THEN -quantity END AS signed,
         row_number() OVER (PARTITION BY stock_id ORDER BY movement_datetime, movement_id) AS n
  FROM m
), p AS (
  SELECT *, sum(coalesce(signed, 0)) OVER w AS moved, count(*) FILTER (signed IS NULL) OVER w AS unknown,
         max(CASE WHEN balance_after IS NOT NULL THEN n END)
           OVER (PARTITION BY stock_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known_at
  FROM s WINDOW w AS (PARTITION BY stock_id ORDER BY n)
), e AS (
  SELECT p.*, CAST(k.balance_after + p.moved - k.moved AS DECIMAL(18,3)) AS expected_balance
  FROM p JOIN p AS k ON k.stock_id = p.stock_id AND k.n = p.known_at AND k.unknown = p.unknown
)
SELECT movement_id, stock_id, outlet_id, movement_datetime, movement_type, quantity, balance_after, expected_balance,
       CAST(balance_after - expected_balance AS DECIMAL(18,3)) AS difference
FROM e WHERE balance_after <> expected_balance
