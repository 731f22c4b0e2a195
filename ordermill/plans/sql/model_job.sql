SELECT 'staging' AS layer, 'stg_orders' AS table_name, count(*) AS row_count, coalesce(fsum(amount), 0) AS control_total
FROM $stg_orders
UNION ALL SELECT 'staging', 'stg_customers', count(*), NULL FROM $stg_customers
UNION ALL SELECT 'staging', 'stg_products', count(*), coalesce(fsum(price), 0) FROM $stg_products
UNION ALL SELECT 'mart', table_name, row_count, control_total FROM $mart_totals
