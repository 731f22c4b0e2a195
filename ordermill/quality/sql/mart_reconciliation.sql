WITH fact AS $completed_orders, marts AS (
    SELECT 'mart_monthly_revenue' AS mart_name, sum(total_orders) AS orders, fsum(total_revenue) AS revenue
    FROM $mart_monthly_revenue
    UNION ALL
    SELECT 'mart_customer_segments', sum(total_orders), fsum(total_spent) FROM $mart_customer_segments
    UNION ALL
    SELECT 'mart_product_performance', sum(total_orders), fsum(total_revenue) FROM $mart_product_performance
), left_out AS (
    SELECT 'mart_monthly_revenue' AS mart_name, count(order_id) AS orders, fsum(net_revenue) AS revenue
    FROM fact WHERE order_date IS NULL OR region IS NULL
    UNION ALL
    SELECT 'mart_customer_segments', count(order_id), fsum(net_revenue)
    FROM fact WHERE customer_id IS NULL OR segment IS NULL OR region IS NULL
    UNION ALL
    SELECT 'mart_product_performance', count(order_id), fsum(net_revenue)
    FROM fact WHERE product_id IS NULL OR category IS NULL OR brand IS NULL
)
SELECT
    mart_name,
    (SELECT count(order_id) FROM fact) AS completed_orders,
    coalesce(marts.orders, 0)::BIGINT AS mart_orders,
    left_out.orders AS excluded_orders,
    (SELECT coalesce(fsum(net_revenue), 0) FROM fact) AS completed_revenue,
    coalesce(marts.revenue, 0) AS mart_revenue,
    coalesce(left_out.revenue, 0) AS excluded_revenue
FROM marts JOIN left_out USING (mart_name)
