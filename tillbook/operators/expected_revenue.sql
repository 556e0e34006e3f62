WITH ${sale_lines},
${week_lines}
SELECT outlet_id, CAST(round_even(coalesce(sum(revenue), 0), 2) AS DECIMAL(18,2)) AS expected_revenue FROM wk GROUP BY outlet_id
