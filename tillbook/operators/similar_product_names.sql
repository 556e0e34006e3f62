WITH l AS (
  SELECT transaction_product_name AS name, count(DISTINCT transaction_id) AS lines FROM outlet_transactions
  WHERE transaction_type = 'balance' AND transaction_product_name IS NOT NULL GROUP BY ALL
), n AS (
  SELECT name, lines, trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS form FROM l
  WHERE name NOT IN (SELECT product_name FROM products)
), c AS (
  SELECT DISTINCT product_name AS name, trim(regexp_replace(lower(product_name), ' +', ' ', 'g'), ' ') AS form FROM products
), f AS (
  SELECT form, CASE WHEN length(form) < 3 THEN [form]
                    ELSE list_distinct(list_transform(range(1, length(form) - 1), lambda i: substring(form, i, 3))) END AS pieces
  FROM (SELECT form FROM n UNION SELECT form FROM c)
), p AS (
  SELECT a.form AS a, b.form AS b, len(list_intersect(a.pieces, b.pieces)) AS shared, len(a.pieces) + len(b.pieces) AS total
  FROM f a JOIN f b ON len(a.pieces) >= 0.69 * len(b.pieces) AND len(b.pieces) >= 0.69 * len(a.pieces)
  WHERE a.form IN (SELECT form FROM n) AND b.form IN (SELECT form FROM c)
)
SELECT n.name AS line_name, c.name AS catalog_name, CAST(shared AS DOUBLE) / (total - shared) AS similarity, lines
FROM p JOIN n ON n.form = p.a JOIN c ON c.form = p.b WHERE CAST(shared AS DOUBLE) / (total - shared) >= 0.7
