SELECT
    table_name, row_count,
    (row_count = 0)::BIGINT + count(*) FILTER (null_count > 0) AS error_count,
    bool_and(error_count = 0) OVER (PARTITION BY table_name LIKE 'raw%') AS accepted,
    regexp_extract(table_name, 'order|customer|product') || 's_raw' AS landed_name
FROM $required_nulls
GROUP BY table_name, row_count
