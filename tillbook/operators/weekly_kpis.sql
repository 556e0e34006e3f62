WITH ${reports_so_far},
${sale_lines},
${week_lines},
${week_kpis}
SELECT * FROM kpis
