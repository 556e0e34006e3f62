WITH ${reports_so_far}
SELECT report_id, outlet_id, local_date, report_revenue, report_purchases FROM rr WHERE local_date BETWEEN DATE '${as_of}' - 13 AND DATE '${as_of}' - 7
