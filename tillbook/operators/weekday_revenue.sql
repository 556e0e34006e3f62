WITH ${reports_so_far}
SELECT outlet_id, CASE WHEN local_date >= DATE '${as_of}' - 6 THEN 'current' ELSE 'previous' END AS period,
  CAST(isodow(local_date) - 1 AS INTEGER) AS weekday, avg(CAST(report_revenue AS DOUBLE)) AS revenue
FROM rr WHERE local_date >= DATE '${as_of}' - 13 GROUP BY ALL
