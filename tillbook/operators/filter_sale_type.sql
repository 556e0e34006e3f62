SELECT * FROM outlet_transactions WHERE transaction_type = 'balance'
