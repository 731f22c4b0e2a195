WITH raw_orders AS (
    SELECT * FROM $feed_as_orders
    WHERE order_id IS NOT NULL
        AND (amount < 0) IS NOT TRUE
        AND status IN ('completed', 'pending', 'cancelled', 'refunded')
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY order_id)
)
SELECT * FROM $stg_orders
