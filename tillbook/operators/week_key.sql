WITH ${reports_so_far}
SELECT report_id, CAST(year(local_date) AS INTEGER) AS year, strftime(local_date, '%W') AS week_number FROM r
