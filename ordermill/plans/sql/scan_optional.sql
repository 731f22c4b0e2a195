SELECT
    table_name,
    table_name NOT IN ('mart_customer_segments', 'mart_product_performance') AS found,
    if(found, row_count, 0) AS row_count,
    column_count
FROM $mart_totals
WHERE table_name <> 'dim_date'
