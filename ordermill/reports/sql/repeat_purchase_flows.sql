WITH steps AS (
    SELECT
        customer_id,
        lag(category) OVER purchases AS from_category,
        category AS to_category,
        order_date::DATE - (lag(order_date) OVER purchases)::DATE AS gap_days
    FROM $stg_orders AS o JOIN $stg_products USING (product_id)
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL AND category IS NOT NULL
    WINDOW purchases AS (PARTITION BY customer_id ORDER BY order_date, o.ingest_seq)
)
SELECT
    from_category, to_category,
    count(*) AS purchases,
    count(DISTINCT customer_id) AS customers,
    avg(gap_days) AS avg_gap_days
FROM steps
WHERE from_category IS NOT NULL
GROUP BY from_category, to_category
