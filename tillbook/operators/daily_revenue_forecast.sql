WITH ${reports_so_far},
days AS (
  SELECT outlet_id, local_date, isodow(local_date) - 1 AS weekday,
         CAST(sum(report_revenue) AS DOUBLE) AS revenue,
         CASE WHEN sum(report_revenue) IS NOT NULL
              THEN pow(0.5, (DATE '${as_of}' - local_date) / 28.0) END AS weight
  FROM rr GROUP BY outlet_id, local_date
), c AS (
  SELECT outlet_id, weekday, sum(weight * revenue) / sum(weight) AS mean, count(revenue) AS n FROM days GROUP BY ALL
), s AS (
  SELECT outlet_id, weekday, sqrt(sum(weight * pow(revenue - mean, 2)) / sum(weight)) AS sd
  FROM days JOIN c USING (outlet_id, weekday) GROUP BY ALL
), bw AS (
  SELECT outlet_id, weekday, mean, n, CASE WHEN n > 1 THEN sd END AS sd FROM c JOIN s USING (outlet_id, weekday)
), ov AS (
  SELECT outlet_id, sum(weight * revenue) / sum(weight) AS outlet_mean FROM days GROUP BY ALL
), t AS (
  SELECT outlet_id, outlet_mean, CAST(DATE '${as_of}' + CAST(i AS INTEGER) AS DATE) AS local_date
  FROM ov, range(1, 8) AS r(i)
)
SELECT t.outlet_id, t.local_date, CAST(isodow(t.local_date) - 1 AS INTEGER) AS weekday,
  coalesce(mean, outlet_mean) AS forecast_revenue,
  coalesce(mean, outlet_mean) - 1.96 * sd AS lower,
  coalesce(mean, outlet_mean) + 1.96 * sd AS upper,
  CAST(coalesce(n, 0) AS BIGINT) AS basis_days
FROM t LEFT JOIN bw ON bw.outlet_id = t.outlet_id AND bw.weekday = isodow(t.local_date) - 1
