WITH ${reports_so_far},
${sale_lines},
${week_lines},
${week_kpis}
SELECT outlet_id, baseline_receipt FROM rk
