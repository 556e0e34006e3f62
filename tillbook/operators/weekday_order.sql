WITH ${reports_so_far},
band AS (
  SELECT outlet_id, isodow(local_date) - 1 AS weekday,
         quantile_cont(CAST(report_revenue AS DOUBLE), 0.025) AS q025,
         quantile_cont(CAST(report_revenue AS DOUBLE), 0.975) AS q975
  FROM rr WHERE local_date <= DATE '${as_of}' - 6 AND report_revenue IS NOT NULL
  GROUP BY ALL
),
firsts AS (
  SELECT p.outlet_id, isodow(p.local_date) - 1 AS weekday, min(p.local_date) AS first_day
  FROM rr p JOIN band b ON b.outlet_id = p.outlet_id AND b.weekday = isodow(p.local_date) - 1
  WHERE p.local_date BETWEEN DATE '${as_of}' - 13 AND DATE '${as_of}' - 7 GROUP BY ALL
)
SELECT outlet_id, CAST(row_number() OVER (PARTITION BY outlet_id ORDER BY first_day, weekday) AS INTEGER) AS axis_position,
  CAST(weekday AS INTEGER) AS weekday FROM firsts
