WITH ${sale_lines}
SELECT transaction_id, transaction_product_name,
  CAST(CASE WHEN starts_with(transaction_product_name, 'Шевр') THEN 200.00 ELSE transaction_product_price END AS DECIMAL(12,2)) AS transaction_product_price,
  CAST(CASE WHEN starts_with(transaction_product_name, 'Шевр') THEN product_qty * 0.2 ELSE product_qty END AS DECIMAL(12,3)) AS product_qty,
  CASE WHEN starts_with(transaction_product_name, 'Шевр') THEN 'кг' ELSE product_unit END AS product_unit
FROM sl
