WITH ${reports_so_far}
SELECT outlet_id, CAST(year(local_date) AS INTEGER) AS year, strftime(local_date, '%W') AS week_number,
  CAST(coalesce(sum(report_revenue), 0) AS DECIMAL(18,2)) AS revenue, CAST(coalesce(sum(report_purchases), 0) AS BIGINT) AS purchases
FROM rr GROUP BY ALL
