WITH counted AS (
    SELECT 'fact_orders' AS table_name, count(*) AS row_count, [
        ('not_null', 'order_id', count(*) - count(order_id)),
        ('not_null', 'customer_id', count(*) - count(customer_id)),
        ('not_null', 'product_id', count(*) - count(product_id)),
        ('not_null', 'amount', NULL),
        ('unique', 'order_id', count(*) - count(DISTINCT [order_id])),
        ('accepted_values', 'status',
            count(*) - count(*) FILTER (status IN ('completed', 'pending', 'cancelled', 'refunded'))),
        ('range', 'quantity', count(*) FILTER (quantity NOT BETWEEN 1 AND 100)),
        ('range', 'discount', count(*) FILTER (discount NOT BETWEEN 0 AND 1))
    ] AS checks
    FROM $fact_orders
    UNION ALL
    SELECT 'dim_customers', count(*), [
        ('not_null', 'customer_id', count(*) - count(customer_id)),
        ('not_null', 'customer_name', count(*) - count(customer_name)),
        ('not_null', 'region', count(*) - count(region)),
        ('unique', 'customer_id', count(*) - count(DISTINCT [customer_id]))
    ]
    FROM $dim_customers
    UNION ALL
    SELECT 'dim_products', count(*), [
        ('not_null', 'product_id', count(*) - count(product_id)),
        ('not_null', 'product_name', count(*) - count(product_name)),
        ('not_null', 'category', count(*) - count(category)),
        ('unique', 'product_id', count(*) - count(DISTINCT [product_id])),
        ('range', 'price', count(*) FILTER (price NOT BETWEEN 0 AND 500000))
    ]
    FROM $dim_products
    UNION ALL
    SELECT 'dim_date', count(*), [
        ('not_null', 'date_id', count(*) - count(date_id)),
        ('not_null', 'full_date', count(*) - count(full_date)),
        ('unique', 'date_id', count(*) - count(DISTINCT [date_id]))
    ]
    FROM $dim_date
    UNION ALL
    SELECT 'mart_monthly_revenue', count(*), [
        ('not_null', 'order_year', count(*) - count(order_year)),
        ('not_null', 'order_month', count(*) - count(order_month)),
        ('not_null', 'total_revenue', count(*) - count(total_revenue))
    ]
    FROM $mart_monthly_revenue
)
SELECT * FROM $graded_findings
