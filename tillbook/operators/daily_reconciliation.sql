WITH ${reports_so_far},
${sale_lines},
dr AS (SELECT outlet_id, local_date, coalesce(sum(report_revenue), 0) AS rev, count(*) AS reports FROM rr GROUP BY ALL
), dl AS (SELECT outlet_id, local_date, coalesce(sum(transaction_product_price * product_qty), 0) AS exp, count(*) AS lines
  FROM sl WHERE local_date <= DATE '${as_of}' GROUP BY ALL
), j AS (
  SELECT coalesce(dr.outlet_id, dl.outlet_id) AS outlet_id, coalesce(dr.local_date, dl.local_date) AS local_date,
         CAST(round_even(coalesce(rev, 0), 2) AS DECIMAL(18,2)) AS reported_revenue,
         CAST(round_even(coalesce(exp, 0), 2) AS DECIMAL(18,2)) AS expected_revenue,
         CAST(coalesce(reports, 0) AS BIGINT) AS reports, CAST(coalesce(lines, 0) AS BIGINT) AS lines
  FROM dr FULL OUTER JOIN dl ON dr.outlet_id = dl.outlet_id AND dr.local_date = dl.local_date
)
SELECT outlet_id, local_date, reported_revenue, expected_revenue,
  CAST(round_even(CAST((reported_revenue - expected_revenue) * 1000000 AS DOUBLE) / nullif(expected_revenue * 100, 0), 0) * 0.01 AS DECIMAL(18,2)) AS deviation_pct, reports, lines
FROM j
