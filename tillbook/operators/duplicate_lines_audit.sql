SELECT transaction_id, any_value(outlet_id) AS outlet_id, any_value(transaction_datetime) AS transaction_datetime,
  count(*) AS copies FROM outlet_transactions GROUP BY transaction_id HAVING count(*) > 1
