WITH ${reports_so_far},
band AS (
  SELECT outlet_id, isodow(local_date) - 1 AS weekday,
         quantile_cont(CAST(report_revenue AS DOUBLE), 0.025) AS q025,
         quantile_cont(CAST(report_revenue AS DOUBLE), 0.975) AS q975
  FROM rr WHERE local_date <= DATE '${as_of}' - 6 AND report_revenue IS NOT NULL
  GROUP BY ALL
)
SELECT outlet_id, CAST(weekday AS INTEGER) AS weekday, q025, q975 FROM band
