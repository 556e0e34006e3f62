WITH ${reports_so_far},
band AS (
  SELECT outlet_id, isodow(local_date) - 1 AS weekday,
         quantile_cont(CAST(report_revenue AS DOUBLE), 0.025) AS q025,
         quantile_cont(CAST(report_revenue AS DOUBLE), 0.975) AS q975
  FROM rr WHERE local_date <= DATE '${as_of}' - 6 AND report_revenue IS NOT NULL
  GROUP BY ALL
)
SELECT p.report_id, p.outlet_id, p.local_date, CAST(isodow(p.local_date) - 1 AS INTEGER) AS weekday,
  p.report_revenue, b.q025, b.q975
FROM rr p JOIN band b ON b.outlet_id = p.outlet_id AND b.weekday = isodow(p.local_date) - 1
WHERE p.local_date BETWEEN DATE '${as_of}' - 13 AND DATE '${as_of}' - 7
