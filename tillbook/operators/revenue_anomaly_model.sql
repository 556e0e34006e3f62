WITH ${reports_so_far},
${sale_lines},
dr AS (SELECT outlet_id, local_date, sum(report_revenue) AS rev, count(*) AS reports FROM rr GROUP BY ALL
), dl AS (SELECT outlet_id, local_date, coalesce(sum(transaction_product_price * product_qty), 0) AS exp
  FROM sl WHERE local_date <= DATE '${as_of}' GROUP BY ALL
), days AS (
  SELECT dr.outlet_id, dr.local_date, isodow(dr.local_date) - 1 AS weekday,
         CAST(round_even(rev, 2) AS DECIMAL(18,2)) AS reported_revenue,
         CAST(round_even(coalesce(exp, 0), 2) AS DECIMAL(18,2)) AS expected_revenue
  FROM dr LEFT JOIN dl ON dr.outlet_id = dl.outlet_id AND dr.local_date = dl.local_date
), d2 AS (
  SELECT *, CAST(reported_revenue AS DOUBLE) AS revenue,
         CAST(reported_revenue AS DOUBLE) / nullif(CAST(expected_revenue AS DOUBLE), 0) AS ratio FROM days
), c AS (SELECT outlet_id, weekday, quantile_cont(revenue, 0.5) AS typical_revenue FROM d2 GROUP BY ALL
), m AS (SELECT d2.outlet_id, d2.weekday, quantile_cont(abs(revenue - typical_revenue), 0.5) AS mad
  FROM d2 JOIN c USING (outlet_id, weekday) GROUP BY ALL
), rc AS (SELECT outlet_id, quantile_cont(ratio, 0.5) AS typical_ratio FROM d2 GROUP BY ALL
), rm AS (SELECT d2.outlet_id, quantile_cont(abs(ratio - typical_ratio), 0.5) AS ratio_mad
  FROM d2 JOIN rc USING (outlet_id) GROUP BY ALL
), s AS (
  SELECT d2.*, typical_revenue, typical_ratio,
         (revenue - typical_revenue) / nullif(1.4826 * mad, 0) AS z,
         (ratio - typical_ratio) / nullif(1.4826 * ratio_mad, 0) AS zr
  FROM d2 JOIN c USING (outlet_id, weekday) JOIN m USING (outlet_id, weekday) JOIN rc USING (outlet_id) JOIN rm USING (outlet_id)
)
SELECT outlet_id, local_date, CAST(weekday AS INTEGER) AS weekday, reported_revenue, expected_revenue, typical_revenue,
  z AS revenue_score, typical_ratio, zr AS match_score,
  CASE WHEN z > 3.5 THEN 'high' WHEN z < -3.5 THEN 'low' WHEN abs(zr) > 3.5 THEN 'mismatch' END AS flag
FROM s
