WITH ${reports_so_far}
SELECT report_id, outlet_id, report_datetime, local_date, report_revenue, report_purchases FROM rr
