WITH t AS (
  SELECT o.*, CAST(timezone('Europe/Chisinau', transaction_datetime) AS DATE) AS local_date,
         o.stock_id IN (SELECT stock_id FROM stocks) AS known_stock
  FROM outlet_transactions o
), r AS (
  SELECT *, CAST(timezone('Europe/Chisinau', report_datetime) AS DATE) AS local_date FROM reports
), s AS (
  SELECT *, product_id IN (SELECT product_id FROM products) AS known_product FROM stocks
)
SELECT 'outlet_transactions' AS table_name, 'repeated_id' AS rule, CAST(count(*) - count(DISTINCT transaction_id) AS BIGINT) AS rows FROM t
UNION ALL SELECT 'outlet_transactions', 'null_outlet', count(*) FILTER (WHERE outlet_id IS NULL) FROM t
UNION ALL SELECT 'outlet_transactions', 'null_stock', count(*) FILTER (WHERE stock_id IS NULL) FROM t
UNION ALL SELECT 'outlet_transactions', 'null_time', count(*) FILTER (WHERE transaction_datetime IS NULL) FROM t
UNION ALL SELECT 'outlet_transactions', 'null_type', count(*) FILTER (WHERE transaction_type IS NULL) FROM t
UNION ALL SELECT 'outlet_transactions', 'future_time', count(*) FILTER (WHERE local_date > DATE '${as_of}') FROM t
UNION ALL SELECT 'outlet_transactions', 'orphan_stock', count(*) FILTER (WHERE stock_id IS NOT NULL AND NOT known_stock) FROM t
UNION ALL SELECT 'outlet_transactions', 'type_variant', count(*) FILTER (WHERE transaction_type <> 'balance' AND lower(trim(transaction_type)) = 'balance') FROM t
UNION ALL SELECT 'reports', 'repeated_id', count(*) - count(DISTINCT report_id) FROM r
UNION ALL SELECT 'reports', 'null_revenue', count(*) FILTER (WHERE report_revenue IS NULL) FROM r
UNION ALL SELECT 'reports', 'null_purchases', count(*) FILTER (WHERE report_purchases IS NULL) FROM r
UNION ALL SELECT 'reports', 'negative_revenue', count(*) FILTER (WHERE report_revenue < 0) FROM r
UNION ALL SELECT 'reports', 'future_time', count(*) FILTER (WHERE local_date > DATE '${as_of}') FROM r
UNION ALL SELECT 'stocks', 'repeated_id', count(*) - count(DISTINCT stock_id) FROM s
UNION ALL SELECT 'stocks', 'null_product', count(*) FILTER (WHERE product_id IS NULL) FROM s
UNION ALL SELECT 'stocks', 'orphan_product', count(*) FILTER (WHERE product_id IS NOT NULL AND NOT known_product) FROM s
UNION ALL SELECT 'products', 'null_unit', count(*) FILTER (WHERE product_unit IS NULL) FROM products
