WITH ${reports_so_far},
${sale_lines},
l AS (
  SELECT outlet_id, local_date, transaction_datetime,
         lag(transaction_datetime) OVER (PARTITION BY outlet_id ORDER BY transaction_datetime, transaction_id) AS prev
  FROM sl WHERE transaction_datetime IS NOT NULL AND local_date <= DATE '${as_of}'
), d AS (
  SELECT outlet_id, local_date,
         count(*) FILTER (WHERE prev IS NULL OR epoch_us(transaction_datetime) - epoch_us(prev) > 120000000) AS receipts
  FROM l GROUP BY ALL
), p AS (SELECT outlet_id, local_date, sum(report_purchases) AS reported_purchases FROM rr GROUP BY ALL)
SELECT d.outlet_id, d.local_date, CAST(receipts AS BIGINT) AS receipts, CAST(reported_purchases AS BIGINT) AS reported_purchases
FROM d LEFT JOIN p ON p.outlet_id = d.outlet_id AND p.local_date = d.local_date
