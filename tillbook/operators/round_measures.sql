WITH ${reports_so_far}
SELECT report_id,
  CAST(round_even(CAST(report_revenue * 100 AS DOUBLE) / nullif(report_purchases * 100, 0), 0) AS DECIMAL(18,0)) AS revenue_0,
  CAST(round_even(CAST(report_revenue * 100 AS DOUBLE) / nullif(report_purchases, 0), 0) * 0.01 AS DECIMAL(18,2)) AS revenue_2
FROM r WHERE report_revenue IS NOT NULL
