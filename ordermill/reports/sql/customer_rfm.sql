SELECT
    customer_id,
    (DATE '2024-01-01' - last_order::DATE)::INT AS recency_days,
    total_orders, total_spent,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS monetary_score
FROM $mart_customer_segments
WHERE last_order IS NOT NULL
