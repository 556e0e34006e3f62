wt AS (
  SELECT outlet_id, year(local_date) AS year, strftime(local_date, '%W') AS week_number,
         coalesce(sum(report_revenue), 0) AS revenue, coalesce(sum(report_purchases), 0) AS purchases
  FROM rr GROUP BY ALL
), base AS (
  SELECT outlet_id, avg(CAST(revenue AS DOUBLE) / nullif(purchases, 0)) AS baseline FROM wt GROUP BY outlet_id
), cur AS (
  SELECT outlet_id,
         coalesce(sum(report_revenue) FILTER (WHERE local_date >= DATE '${as_of}' - 6), 0) AS rev,
         coalesce(sum(report_purchases) FILTER (WHERE local_date >= DATE '${as_of}' - 6), 0) AS purch
  FROM rr GROUP BY outlet_id
), rk AS (
  SELECT cur.outlet_id, CAST(round_even(rev, 2) AS DECIMAL(18,2)) AS reported_revenue,
         CAST(purch AS BIGINT) AS customers,
         CAST(round_even(CAST(rev * 100 AS DOUBLE) / nullif(purch * 100, 0), 0) AS DECIMAL(18,0)) AS avg_receipt,
         CAST(round_even(baseline, 0) AS DECIMAL(18,0)) AS baseline_receipt
  FROM cur JOIN base USING (outlet_id)
), ex AS (
  SELECT outlet_id, CAST(round_even(coalesce(sum(revenue), 0), 2) AS DECIMAL(18,2)) AS expected_revenue
  FROM wk GROUP BY outlet_id
), kpi AS (
  SELECT coalesce(rk.outlet_id, ex.outlet_id) AS outlet_id,
         coalesce(rk.reported_revenue, 0) AS reported_revenue,
         coalesce(ex.expected_revenue, 0) AS expected_revenue,
         coalesce(rk.customers, 0) AS customers, rk.avg_receipt, rk.baseline_receipt
  FROM rk FULL OUTER JOIN ex ON rk.outlet_id = ex.outlet_id
), kpis AS (
  SELECT outlet_id, CAST(reported_revenue AS DECIMAL(18,2)) AS reported_revenue,
         CAST(expected_revenue AS DECIMAL(18,2)) AS expected_revenue, customers, avg_receipt, baseline_receipt,
         CAST(round_even(CAST((reported_revenue - expected_revenue) * 1000000 AS DOUBLE) / nullif(expected_revenue * 100, 0), 0) * 0.01 AS DECIMAL(18,2)) AS revenue_deviation_pct,
         CAST(round_even(CAST((avg_receipt - baseline_receipt) * 10000 AS DOUBLE) / nullif(baseline_receipt, 0), 0) * 0.01 AS DECIMAL(18,2)) AS receipt_deviation_pct
  FROM kpi
)
