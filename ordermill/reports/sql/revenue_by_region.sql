SELECT region, coalesce(sum(exact_revenue), 0)::DOUBLE AS revenue, revenue / nullif(sum(revenue) OVER (), 0) AS share
FROM $completed_orders
WHERE order_year = 2023 AND region IS NOT NULL
GROUP BY region
