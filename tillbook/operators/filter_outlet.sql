SELECT * FROM outlet_transactions WHERE outlet_id IN (5)
