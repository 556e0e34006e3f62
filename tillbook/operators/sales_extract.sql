WITH ${sale_lines}
SELECT transaction_id, outlet_id, transaction_datetime, transaction_type, transaction_product_name, transaction_product_price, product_qty, product_unit, balance_after FROM sl
