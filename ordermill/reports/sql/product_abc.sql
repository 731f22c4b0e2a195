WITH catalogue AS (
    SELECT p.product_id, p.category, coalesce(m.total_revenue, 0) AS total_revenue
    FROM $dim_products AS p
    LEFT JOIN $mart_product_performance AS m USING (product_id)
    WHERE p.product_id IS NOT NULL AND p.category IS NOT NULL AND p.brand IS NOT NULL
), earning AS (
    SELECT
        *,
        round(total_revenue * 100)::BIGINT AS cents,
        sum(cents) OVER (ORDER BY total_revenue DESC, product_id) AS cents_so_far,
        sum(cents) OVER () AS all_cents
    FROM catalogue
    WHERE total_revenue > 0
)
SELECT
    product_id, category, total_revenue,
    cents_so_far / all_cents AS cumulative_share,
    CASE
        WHEN (cents_so_far - cents) * 100 < all_cents * 80 THEN 'A'
        WHEN (cents_so_far - cents) * 100 < all_cents * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM earning
UNION ALL
SELECT *, NULL, 'none' FROM catalogue WHERE total_revenue <= 0
