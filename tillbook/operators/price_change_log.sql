WITH ${sale_lines},
l AS (
  SELECT outlet_id, transaction_product_name AS product_name, transaction_id, transaction_datetime,
         transaction_product_price AS price,
         lag(transaction_product_price) OVER (PARTITION BY outlet_id, transaction_product_name
                                              ORDER BY transaction_datetime, transaction_id) AS prev
  FROM sl WHERE transaction_datetime IS NOT NULL AND transaction_product_name IS NOT NULL
    AND transaction_product_price IS NOT NULL
), g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> price THEN 1 ELSE 0 END)
              OVER (PARTITION BY outlet_id, product_name ORDER BY transaction_datetime, transaction_id) AS run
  FROM l
)
SELECT outlet_id, product_name, min(transaction_datetime) AS valid_from, max(transaction_datetime) AS valid_to,
  any_value(price) AS price, count(*) AS lines
FROM g GROUP BY outlet_id, product_name, run
