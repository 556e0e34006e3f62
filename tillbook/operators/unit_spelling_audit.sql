WITH known AS (
  SELECT * FROM (VALUES ('кг'), ('шт'), ('уп')) AS v(unit)
), variants AS (
  SELECT p.product_id, p.product_name, p.product_unit,
    (SELECT min(k.unit) FROM known k
      WHERE lower(k.unit) = lower(regexp_replace(p.product_unit, '\s+', '', 'g'))) AS known_unit
  FROM products p
  WHERE p.product_unit IS NOT NULL AND p.product_unit NOT IN (SELECT unit FROM known)
), pos AS (
  SELECT DISTINCT stock_id, product_id FROM stocks WHERE product_id IS NOT NULL
), sl AS (
  SELECT DISTINCT t.transaction_id, pos.product_id, t.transaction_product_name,
         t.transaction_product_price, t.product_qty, v.product_unit,
         CAST(timezone('Europe/Chisinau', t.transaction_datetime) AS DATE) AS local_date
  FROM outlet_transactions t
  JOIN pos ON t.stock_id = pos.stock_id
  JOIN variants v ON v.product_id = pos.product_id
  WHERE t.transaction_type = 'balance' AND t.outlet_id IS NOT NULL
), lines AS (
  SELECT product_id, transaction_product_price * product_qty AS revenue,
         CASE WHEN starts_with(transaction_product_name, 'Шевр') THEN 'кг' ELSE product_unit END AS unit_after
  FROM sl WHERE local_date <= DATE '${as_of}'
), per AS (
  SELECT product_id, count(*) AS sale_lines, sum(revenue) AS revenue,
    count(*) FILTER (WHERE unit_after <> 'кг'
                     AND lower(regexp_replace(unit_after, '\s+', '', 'g')) = 'кг') AS weight_lines_lost
  FROM lines GROUP BY product_id
)
SELECT v.product_id, v.product_name, v.product_unit, v.known_unit,
  coalesce(per.sale_lines, 0) AS sale_lines,
  round_even(coalesce(per.revenue, 0), 2) AS revenue,
  coalesce(per.weight_lines_lost, 0) AS weight_lines_lost
FROM variants v LEFT JOIN per ON per.product_id = v.product_id
