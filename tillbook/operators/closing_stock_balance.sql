WITH m AS (
  SELECT DISTINCT transaction_id, outlet_id, stock_id, transaction_datetime, balance_after FROM outlet_transactions
  WHERE stock_id IS NOT NULL AND transaction_datetime IS NOT NULL AND balance_after IS NOT NULL
    AND CAST(timezone('Europe/Chisinau', transaction_datetime) AS DATE) <= DATE '${as_of}'
)
SELECT stock_id, outlet_id, transaction_datetime AS last_movement, balance_after AS balance FROM m
QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY transaction_datetime DESC, transaction_id DESC) = 1
