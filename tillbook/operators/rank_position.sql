WITH ${sale_lines},
${week_lines},
rbp AS (SELECT outlet_id, transaction_product_name AS product_name, coalesce(sum(revenue), 0) AS revenue
  FROM wk WHERE transaction_product_name IS NOT NULL GROUP BY ALL)
SELECT outlet_id, product_name, CAST(row_number() OVER (PARTITION BY outlet_id ORDER BY revenue DESC, product_name) AS INTEGER) AS position FROM rbp
