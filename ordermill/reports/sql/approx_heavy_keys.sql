-- The candidates are counted exactly, so the estimate has an exact answer.
SELECT column_name, key_value, count(*) AS approx_rows, (SELECT count(*) FROM raw_orders) AS total_rows
FROM (UNPIVOT raw_orders ON customer_id, product_id INTO NAME column_name VALUE key_value)
GROUP BY column_name, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM raw_orders)
