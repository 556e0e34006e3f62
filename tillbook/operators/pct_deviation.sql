WITH ${reports_so_far},
${sale_lines},
${week_lines},
${week_kpis}
SELECT outlet_id, revenue_deviation_pct, receipt_deviation_pct FROM kpis
