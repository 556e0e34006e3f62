WITH ${reports_so_far}
SELECT report_id, CAST(isodow(local_date) - 1 AS INTEGER) AS weekday, ['Пн','Вт','Ср','Чт','Пт','Сб','Вс'][isodow(local_date)] AS label FROM r
