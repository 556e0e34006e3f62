WITH ${reports_so_far}
SELECT report_id, local_date FROM r
