-- The number of null or NaN values in every required column of every source.
WITH counted AS (
    SELECT 'raw_orders' AS table_name, count(*) AS row_count,
        count(*) - count(COLUMNS(['order_id', 'customer_id', 'product_id', 'order_date'])),
        count(*) - count(nullif(amount::VARCHAR, 'nan')) AS amount
    FROM raw_orders
    UNION ALL BY NAME
    SELECT 'order_feed' AS table_name, count(*) AS row_count,
        count(*) - count(COLUMNS(['order_id', 'customer_id', 'product_id', 'order_date'])),
        count(*) - count(nullif(amount::VARCHAR, 'nan')) AS amount
    FROM order_feed
    UNION ALL BY NAME
    SELECT 'raw_customers' AS table_name, count(*) AS row_count,
        count(*) - count(COLUMNS(['customer_id', 'customer_name', 'city', 'region']))
    FROM raw_customers
    UNION ALL BY NAME
    SELECT 'customer_updates' AS table_name, count(*) AS row_count,
        count(*) - count(COLUMNS(['customer_id', 'customer_name', 'city', 'region']))
    FROM customer_updates
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, count(*) AS row_count,
        count(*) - count(COLUMNS(['product_id', 'product_name', 'category'])),
        count(*) - count(nullif(price::VARCHAR, 'nan')) AS price
    FROM raw_products
    UNION ALL BY NAME
    SELECT 'product_updates' AS table_name, count(*) AS row_count,
        count(*) - count(COLUMNS(['product_id', 'product_name', 'category'])),
        count(*) - count(nullif(price::VARCHAR, 'nan')) AS price
    FROM product_updates
)
UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count
