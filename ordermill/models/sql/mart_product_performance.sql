WITH totals AS (
    SELECT
        product_id, category, brand,
        count(order_id) AS total_orders,
        coalesce(sum(quantity), 0)::BIGINT AS total_qty,
        round_even(coalesce(sum(exact_revenue), 0)::DOUBLE * 100, 0) / 100 AS total_revenue,
        round_even(coalesce(sum(exact_profit), 0)::DOUBLE * 100, 0) / 100 AS total_profit,
        round_even(sum(unit_price::DECIMAL(24, 6))::DOUBLE / count(unit_price) * 100, 0) / 100 AS avg_price,
        round_even(sum(discount::DECIMAL(24, 6))::DOUBLE / count(discount) * 100, 0) / 100 AS avg_discount
    FROM $completed_orders
    WHERE product_id IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL
    GROUP BY product_id, category, brand
)
SELECT
    *,
    round_even(total_profit / nullif(total_revenue, 0) * 100 * 100, 0) / 100 AS profit_margin_pct,
    (rank() OVER by_revenue + count(*) OVER by_revenue) // 2 AS revenue_rank
FROM totals
WINDOW by_revenue AS (ORDER BY total_revenue DESC)
