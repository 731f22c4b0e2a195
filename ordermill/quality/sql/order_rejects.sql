WITH numbered AS (SELECT *, min(ingest_seq) OVER (PARTITION BY order_id) AS first_seq FROM raw_orders)
SELECT
    ingest_seq, order_id,
    CASE WHEN ingest_seq > first_seq THEN 'duplicate' WHEN amount < 0 THEN 'negative_amount' ELSE 'unknown_status' END
        AS reason,
    first_seq, status,
    nullif(amount::VARCHAR, 'nan')::DOUBLE AS amount
FROM numbered
WHERE ingest_seq NOT IN (SELECT ingest_seq FROM $stg_orders)
