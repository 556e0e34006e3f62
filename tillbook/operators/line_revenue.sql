WITH t AS (SELECT DISTINCT transaction_id, transaction_product_price, product_qty FROM outlet_transactions)
SELECT transaction_id, CAST(transaction_product_price * product_qty AS DECIMAL(25,5)) AS revenue FROM t
