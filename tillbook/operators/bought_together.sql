WITH pos AS (
  SELECT DISTINCT stock_id, product_id FROM stocks
), l AS (
  SELECT DISTINCT t.transaction_id, t.outlet_id, product_id, t.transaction_datetime AS t
  FROM outlet_transactions t JOIN pos USING (stock_id) JOIN products USING (product_id)
  WHERE t.transaction_type = 'balance' AND t.outlet_id IS NOT NULL AND t.transaction_datetime IS NOT NULL
    AND CAST(timezone('Europe/Chisinau', t.transaction_datetime) AS DATE) <= DATE '${as_of}'
), g AS (
  SELECT *, CASE WHEN epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY outlet_id ORDER BY t, transaction_id)) <= 120000000
                 THEN 0 ELSE 1 END AS starts FROM l
), r AS (
  SELECT DISTINCT outlet_id, product_id, receipt FROM (
    SELECT outlet_id, product_id, sum(starts) OVER (PARTITION BY outlet_id ORDER BY t, transaction_id ROWS UNBOUNDED PRECEDING) AS receipt FROM g)
), total AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT outlet_id, receipt FROM r)
), one AS (
  SELECT product_id, count(*) / any_value(n) AS share FROM r, total GROUP BY ALL
), two AS (
  SELECT a.product_id AS a, b.product_id AS b, count(*) AS receipts
  FROM r a JOIN r b ON a.outlet_id = b.outlet_id AND a.receipt = b.receipt AND a.product_id < b.product_id GROUP BY ALL
), three AS (
  SELECT a.product_id AS a, b.product_id AS b, c.product_id AS c, count(*) AS receipts
  FROM r a JOIN r b ON a.outlet_id = b.outlet_id AND a.receipt = b.receipt AND a.product_id < b.product_id
  JOIN r c ON c.outlet_id = b.outlet_id AND c.receipt = b.receipt AND b.product_id < c.product_id GROUP BY ALL
)
SELECT [a, b] AS products, receipts, receipts / n / (x.share * y.share) AS lift
FROM two, total JOIN one x ON x.product_id = a JOIN one y ON y.product_id = b WHERE receipts >= 0.00005 * n
UNION ALL
SELECT [a, b, c], receipts, receipts / n / (x.share * y.share * z.share)
FROM three, total JOIN one x ON x.product_id = a JOIN one y ON y.product_id = b JOIN one z ON z.product_id = c
WHERE receipts >= 0.00005 * n
