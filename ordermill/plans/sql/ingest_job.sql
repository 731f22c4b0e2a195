SELECT table_name, row_count, error_count, accepted AS landed, if(accepted, row_count, NULL) AS landed_rows
FROM $source_errors
WHERE table_name LIKE 'raw%'
