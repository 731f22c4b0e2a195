WITH contents AS (
    SELECT 'raw_orders' AS table_name, order_id AS key_value, ingest_seq, [
        customer_id, product_id, order_date, quantity::VARCHAR,
        nullif(if(unit_price = 0, 0, unit_price)::VARCHAR, 'nan'),
        nullif(if(discount = 0, 0, discount)::VARCHAR, 'nan'), nullif(if(amount = 0, 0, amount)::VARCHAR, 'nan'),
        status, payment_method
    ] AS content
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', customer_id, ingest_seq,
        [customer_name, email, city, region, segment, signup_date, is_active::VARCHAR]
    FROM raw_customers
    UNION ALL
    SELECT 'raw_products', product_id, ingest_seq, [
        product_name, category, nullif(if(price = 0, 0, price)::VARCHAR, 'nan'),
        nullif(if(cost = 0, 0, cost)::VARCHAR, 'nan'), brand, is_available::VARCHAR
    ]
    FROM raw_products
)
SELECT
    table_name, key_value,
    count(*) AS copies,
    count(DISTINCT content) AS variants,
    min(ingest_seq) AS first_seq,
    max(ingest_seq) AS last_seq
FROM contents
GROUP BY table_name, key_value
HAVING copies > 1
