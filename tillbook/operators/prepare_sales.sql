WITH ${sale_lines},
${week_lines}
SELECT transaction_id, outlet_id, local_date, transaction_product_name,
  CAST(transaction_product_price AS DECIMAL(12,2)) AS transaction_product_price,
  CAST(product_qty AS DECIMAL(13,4)) AS product_qty, product_unit, revenue FROM wk
