r AS (
  SELECT DISTINCT report_id, outlet_id, report_datetime, report_revenue, report_purchases,
         CAST(timezone('Europe/Chisinau', report_datetime) AS DATE) AS local_date
  FROM reports
), rr AS (
  SELECT * FROM r WHERE local_date <= DATE '${as_of}'
)
