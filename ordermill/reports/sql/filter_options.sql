WITH fact AS $fact_orders
SELECT 'year' AS dimension, order_year::VARCHAR AS value, row_number() OVER (ORDER BY order_year DESC)::INT AS position
FROM fact WHERE order_year IS NOT NULL GROUP BY order_year
UNION ALL
SELECT 'region', region, row_number() OVER (ORDER BY region)::INT FROM fact WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'category', category, row_number() OVER (ORDER BY category)::INT
FROM fact WHERE category IS NOT NULL GROUP BY category
