SELECT
    category,
    coalesce(sum(exact_revenue), 0)::DOUBLE AS revenue,
    row_number() OVER (ORDER BY revenue DESC, category)::INT AS position
FROM $completed_orders
WHERE order_year = 2022 AND region = 'Coast' AND category IS NOT NULL
GROUP BY category
QUALIFY position <= 8
