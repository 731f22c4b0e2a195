SELECT
    count(*) AS total_orders,
    count(*) FILTER (status = 'completed') AS completed_orders,
    coalesce(fsum(net_revenue) FILTER (status = 'completed'), 0) AS total_revenue,
    favg(net_revenue) FILTER (status = 'completed') AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT product_id) AS unique_products
FROM $fact_orders
