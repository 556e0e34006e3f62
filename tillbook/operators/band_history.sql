WITH ${reports_so_far}
SELECT report_id, outlet_id, local_date, report_revenue FROM rr WHERE local_date <= DATE '${as_of}' - 6
