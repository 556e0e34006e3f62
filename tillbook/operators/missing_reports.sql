WITH ${reports_so_far},
days AS (SELECT DISTINCT outlet_id, local_date FROM rr
), spans AS (SELECT outlet_id, min(local_date) AS f, max(local_date) AS l FROM days GROUP BY outlet_id
), cal AS (SELECT outlet_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS local_date FROM spans)
SELECT outlet_id, local_date, CAST(isodow(local_date) - 1 AS INTEGER) AS weekday
FROM cal WHERE (outlet_id, local_date) NOT IN (SELECT (outlet_id, local_date) FROM days)
