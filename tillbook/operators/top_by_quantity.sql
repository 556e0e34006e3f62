WITH ${sale_lines},
${week_lines},
tot AS (
  SELECT outlet_id, transaction_product_name AS product_name, coalesce(sum(revenue), 0) AS revenue,
         coalesce(sum(product_qty) FILTER (WHERE product_unit = 'кг'), 0) AS quantity,
         count(*) FILTER (WHERE product_unit = 'кг') AS weight_lines
  FROM wk WHERE transaction_product_name IS NOT NULL GROUP BY ALL
), top_rev AS (
  SELECT outlet_id, CAST(row_number() OVER (PARTITION BY outlet_id ORDER BY revenue DESC, product_name) AS INTEGER) AS rank,
         product_name, CAST(round_even(revenue, 2) AS DECIMAL(18,2)) AS revenue
  FROM tot QUALIFY rank <= 5
), top_qty AS (
  SELECT outlet_id, CAST(row_number() OVER (PARTITION BY outlet_id ORDER BY quantity DESC, product_name) AS INTEGER) AS rank,
         product_name, CAST(round_even(quantity, 3) AS DECIMAL(18,3)) AS quantity
  FROM tot WHERE weight_lines > 0 QUALIFY rank <= 5
)
SELECT * FROM top_qty
