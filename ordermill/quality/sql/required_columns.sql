SELECT
    table_name, column_name,
    true AS present,
    null_count, row_count,
    bool_and(row_count > 0 AND null_count = 0) OVER (PARTITION BY table_name) AS source_valid
FROM $required_nulls
WHERE table_name LIKE 'raw%'
