WITH ${reports_so_far},
band AS (
  SELECT outlet_id, isodow(local_date) - 1 AS weekday,
         quantile_cont(CAST(report_revenue AS DOUBLE), 0.025) AS q025,
         quantile_cont(CAST(report_revenue AS DOUBLE), 0.975) AS q975
  FROM rr WHERE local_date <= DATE '${as_of}' - 6 AND report_revenue IS NOT NULL
  GROUP BY ALL
),
two AS (
  SELECT *, isodow(local_date) - 1 AS weekday, local_date >= DATE '${as_of}' - 6 AS is_current
  FROM rr WHERE local_date >= DATE '${as_of}' - 13
), means AS (
  SELECT outlet_id, weekday,
         avg(CAST(report_revenue AS DOUBLE)) FILTER (WHERE is_current) AS current_revenue,
         avg(CAST(report_revenue AS DOUBLE)) FILTER (WHERE NOT is_current) AS previous_revenue,
         count(*) FILTER (WHERE NOT is_current) AS previous_reports
  FROM two GROUP BY ALL
), cmp AS (
  SELECT m.outlet_id,
         CAST((m.weekday - (isodow(DATE '${as_of}' - 6) - 1) + 7) % 7 + 1 AS INTEGER) AS position,
         ['Пн','Вт','Ср','Чт','Пт','Сб','Вс'][m.weekday + 1] AS weekday,
         current_revenue, previous_revenue,
         CASE WHEN previous_reports > 0 THEN b.q025 END AS q025,
         CASE WHEN previous_reports > 0 THEN b.q975 END AS q975
  FROM means m LEFT JOIN band b ON b.outlet_id = m.outlet_id AND b.weekday = m.weekday
)
SELECT outlet_id, CAST(DATE '${as_of}' - 6 + (position - 1) AS DATE) AS local_date, current_revenue, q025, q975,
  CASE WHEN q025 IS NULL OR q975 IS NULL THEN NULL WHEN current_revenue < q025 THEN 'below'
       WHEN current_revenue > q975 THEN 'above' ELSE 'within' END AS flag
FROM cmp WHERE current_revenue IS NOT NULL
