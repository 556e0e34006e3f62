WITH ${sale_lines}
SELECT transaction_id, outlet_id, local_date FROM sl WHERE local_date BETWEEN DATE '${as_of}' - 6 AND DATE '${as_of}'
