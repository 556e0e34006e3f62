WITH t AS (SELECT DISTINCT transaction_id, transaction_datetime FROM outlet_transactions WHERE transaction_datetime IS NOT NULL)
SELECT transaction_id, timezone('Europe/Chisinau', transaction_datetime) AS local_time FROM t
