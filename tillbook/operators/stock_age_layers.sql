WITH m AS (
  SELECT DISTINCT stock_id, movement_id, movement_datetime AS t, balance_after,
         CAST(timezone('Europe/Chisinau', movement_datetime) AS DATE) AS day,
         CASE WHEN movement_type IN ('supply', 'return', 'inventory') THEN quantity
              WHEN movement_type IN ('balance', 'write_off') THEN -quantity END AS signed
  FROM stock_ledger WHERE stock_id IS NOT NULL AND movement_datetime IS NOT NULL
), c AS (
  SELECT *, sum(signed) OVER w AS moved,
         sum(CASE WHEN signed > 0 THEN signed ELSE 0 END) OVER w AS came,
         sum(CASE WHEN signed < 0 THEN -signed ELSE 0 END) OVER w AS went
  FROM m WHERE signed IS NOT NULL AND day <= DATE '${as_of}'
  WINDOW w AS (PARTITION BY stock_id ORDER BY t, movement_id ROWS UNBOUNDED PRECEDING)
), o AS (
  SELECT stock_id, greatest(coalesce(arg_min(balance_after - moved, (t, movement_id)) FILTER (balance_after IS NOT NULL), 0), 0) AS opening,
         max(came) AS all_came, max(went) AS all_went FROM c GROUP BY stock_id
), i AS (
  SELECT stock_id, NULL AS id, NULL AS day, 0 AS a, opening AS b FROM o
  UNION ALL SELECT c.stock_id, movement_id, day, opening + came - signed, opening + came FROM c JOIN o USING (stock_id) WHERE signed > 0
  UNION ALL SELECT stock_id, NULL, NULL, opening + all_came, 1e12 FROM o
), u AS (
  SELECT stock_id, movement_id AS id, day, went + signed AS a, went AS b FROM c WHERE signed < 0
  UNION ALL SELECT stock_id, NULL, NULL, all_went, greatest(opening + all_came, all_went) FROM o
)
SELECT i.stock_id, i.id AS in_id, u.id AS out_id,
       CAST(sum(least(i.b, u.b) - greatest(i.a, u.a)) AS DECIMAL(18,3)) AS quantity,
       CAST(any_value(coalesce(u.day, DATE '${as_of}') - i.day) AS INTEGER) AS age_days
FROM i JOIN u ON i.stock_id = u.stock_id AND i.a < u.b AND u.a < i.b AND i.a < i.b AND u.a < u.b
GROUP BY ALL
