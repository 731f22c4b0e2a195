-- Cleans every row of product_rows, which the enclosing statement defines.
WITH priced AS (
    SELECT * REPLACE (CASE WHEN price < 0 THEN 0 ELSE nullif(price::VARCHAR, 'nan')::DOUBLE END AS price)
    FROM product_rows
), costed AS (
    SELECT * REPLACE (
        coalesce(nullif(cost::VARCHAR, 'nan')::DOUBLE, price / 2) AS cost,
        coalesce(is_available, true) AS is_available
    )
    FROM priced
)
SELECT *, round_even((price - cost) / nullif(price, 0) * 100 * 100, 0) / 100 AS margin FROM costed
