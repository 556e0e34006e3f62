wk AS (
  SELECT transaction_id, outlet_id, local_date, transaction_product_name,
         CAST(transaction_product_price * product_qty AS DECIMAL(25,5)) AS revenue,
         CASE WHEN starts_with(transaction_product_name, 'Шевр') THEN 'кг' ELSE product_unit END AS product_unit,
         CASE WHEN starts_with(transaction_product_name, 'Шевр') THEN 200.00 ELSE transaction_product_price END AS transaction_product_price,
         CASE WHEN starts_with(transaction_product_name, 'Шевр') THEN product_qty * 0.2 ELSE product_qty END AS product_qty
  FROM sl
  WHERE local_date BETWEEN DATE '${as_of}' - 6 AND DATE '${as_of}'
)
