WITH totals AS (
    SELECT
        order_year, region, product_id, category, brand,
        count(order_id) AS total_orders,
        round_even(coalesce(sum(exact_revenue), 0)::DOUBLE * 100, 0) / 100 AS total_revenue
    FROM $completed_orders
    WHERE order_date IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_year, region,
    row_number() OVER (PARTITION BY order_year, region ORDER BY total_revenue DESC, product_id)::INT AS position,
    product_id, category, brand, total_orders, total_revenue
FROM totals
QUALIFY position <= 10
