SELECT
    customer_id, segment, region,
    count(order_id) AS total_orders,
    round_even(coalesce(sum(exact_revenue), 0)::DOUBLE * 100, 0) / 100 AS total_spent,
    round_even(sum(exact_revenue)::DOUBLE / count(net_revenue) * 100, 0) / 100 AS avg_order_value,
    min(order_date) AS first_order,
    max(order_date) AS last_order,
    CASE
        WHEN total_spent <= 0 THEN NULL
        WHEN total_spent <= 10000 THEN 'Low'
        WHEN total_spent <= 50000 THEN 'Medium'
        WHEN total_spent <= 200000 THEN 'High'
        ELSE 'Platinum'
    END AS clv_bucket
FROM $completed_orders
WHERE customer_id IS NOT NULL AND segment IS NOT NULL AND region IS NOT NULL
GROUP BY customer_id, segment, region
