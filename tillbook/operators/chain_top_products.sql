WITH ${sale_lines},
${week_lines},
byname AS (SELECT transaction_product_name AS product_name, coalesce(sum(revenue), 0) AS revenue,
  count(DISTINCT outlet_id) AS outlets FROM wk WHERE transaction_product_name IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name) AS INTEGER) AS rank, product_name,
  CAST(round_even(revenue, 2) AS DECIMAL(18,2)) AS revenue, CAST(outlets AS BIGINT) AS outlets FROM byname QUALIFY rank <= 5
