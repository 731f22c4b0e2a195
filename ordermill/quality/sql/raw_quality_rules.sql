WITH orders AS (
    SELECT 'raw_orders' AS table_name, * FROM raw_orders
    UNION ALL BY NAME
    SELECT 'order_feed' AS table_name, * FROM order_feed
), counted AS (
    SELECT table_name, count(ingest_seq) AS row_count, [
        ('not_null', 'order_id', row_count - count(order_id)),
        ('not_null', 'customer_id', row_count - count(customer_id)),
        ('not_null', 'product_id', row_count - count(product_id)),
        ('not_null', 'amount', row_count - count(nullif(amount::VARCHAR, 'nan'))),
        ('unique', 'order_id', row_count - count(DISTINCT [order_id]) FILTER (ingest_seq IS NOT NULL)),
        ('accepted_values', 'status',
            row_count - count(*) FILTER (status IN ('completed', 'pending', 'cancelled', 'refunded'))),
        ('range', 'quantity', count(*) FILTER (quantity NOT BETWEEN 1 AND 100)),
        ('range', 'discount', count(*) FILTER (nullif(discount::VARCHAR, 'nan')::DOUBLE NOT BETWEEN 0 AND 1))
    ] AS checks
    FROM (VALUES ('raw_orders'), ('order_feed')) AS names(table_name)
    LEFT JOIN orders USING (table_name)
    GROUP BY table_name
)
SELECT * FROM $graded_findings
