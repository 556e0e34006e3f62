WITH ${sale_lines},
${week_lines}
SELECT outlet_id, transaction_product_name AS product_name,
  CAST(coalesce(sum(product_qty), 0) AS DECIMAL(38,3)) AS quantity FROM wk
WHERE transaction_product_name IS NOT NULL AND product_unit = 'кг' GROUP BY ALL
