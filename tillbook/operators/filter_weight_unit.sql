WITH ${sale_lines},
${week_lines}
SELECT transaction_id, outlet_id, transaction_product_name, CAST(product_qty AS DECIMAL(12,3)) AS product_qty FROM wk WHERE product_unit = 'кг'
