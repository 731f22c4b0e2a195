SELECT
    count(*) AS total_orders,
    coalesce(fsum(net_revenue), 0) AS total_revenue,
    favg(net_revenue) AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers
FROM $completed_orders
WHERE order_year = 2023 AND region = 'Coast'
