WITH ${reports_so_far}
SELECT report_id, outlet_id, report_datetime, report_revenue, report_purchases FROM r
