SELECT 'fact_orders' AS table_name, count(*) AS row_count, coalesce(fsum(net_revenue), 0) AS control_total,
    24 AS column_count
FROM $fact_orders
UNION ALL SELECT 'dim_customers', count(*), NULL, 12 FROM $dim_customers
UNION ALL SELECT 'dim_products', count(*), coalesce(fsum(price), 0), 8 FROM $dim_products
UNION ALL SELECT 'dim_date', count(*), NULL, 12 FROM $dim_date
UNION ALL SELECT 'mart_monthly_revenue', count(*), coalesce(fsum(total_revenue), 0), 8 FROM $mart_monthly_revenue
UNION ALL SELECT 'mart_customer_segments', count(*), coalesce(fsum(total_spent), 0), 9 FROM $mart_customer_segments
UNION ALL
SELECT 'mart_product_performance', count(*), coalesce(fsum(total_revenue), 0), 11 FROM $mart_product_performance
