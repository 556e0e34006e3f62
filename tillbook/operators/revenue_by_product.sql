WITH ${sale_lines},
${week_lines}
SELECT outlet_id, transaction_product_name AS product_name,
  CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,5)) AS revenue FROM wk WHERE transaction_product_name IS NOT NULL GROUP BY ALL
