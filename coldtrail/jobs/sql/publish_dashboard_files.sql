SELECT export_name, row_key, measure, earlier.value AS value_before, later.value AS value_after
FROM previous_dashboard_figures AS earlier
FULL JOIN dashboard_figures AS later USING (export_name, row_key, measure)
