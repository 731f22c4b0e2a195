SELECT table_name, row_count, control_total FROM $mart_totals WHERE $refresh_outcome = 'published'
