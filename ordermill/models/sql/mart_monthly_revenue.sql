SELECT
    order_year, order_month, region,
    count(order_id) AS total_orders,
    round_even(coalesce(sum(exact_revenue), 0)::DOUBLE * 100, 0) / 100 AS total_revenue,
    round_even(coalesce(sum(exact_profit), 0)::DOUBLE * 100, 0) / 100 AS total_profit,
    round_even(sum(exact_revenue)::DOUBLE / count(net_revenue) * 100, 0) / 100 AS avg_order_value,
    count(DISTINCT customer_id) AS total_customers
FROM $completed_orders
WHERE order_date IS NOT NULL AND region IS NOT NULL
GROUP BY order_year, order_month, region
