WITH ${reports_so_far},
${sale_lines},
${week_lines},
${week_kpis}
SELECT CAST(row_number() OVER (ORDER BY reported_revenue DESC, outlet_id) AS INTEGER) AS rank,
  outlet_id, reported_revenue, revenue_deviation_pct,
  CAST(round_even(CAST(reported_revenue * 1000000 AS DOUBLE) / nullif(sum(reported_revenue) OVER () * 100, 0), 0) * 0.01 AS DECIMAL(18,2)) AS share_pct
FROM kpis
