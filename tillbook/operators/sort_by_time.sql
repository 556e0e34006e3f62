WITH ${reports_so_far}
SELECT outlet_id, report_datetime, report_id FROM r ORDER BY outlet_id, report_datetime NULLS LAST, report_id
