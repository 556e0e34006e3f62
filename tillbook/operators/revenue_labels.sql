WITH ${reports_so_far}
SELECT report_id, outlet_id, local_date, CAST(CAST(round_even(report_revenue, 0) AS DECIMAL(38,0)) AS VARCHAR) AS label
FROM rr WHERE local_date >= DATE '${as_of}' - 6 AND report_revenue IS NOT NULL
