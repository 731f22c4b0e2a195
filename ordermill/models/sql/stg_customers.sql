WITH customer_rows AS (
    SELECT * FROM raw_customers QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY customer_id)
)
SELECT * FROM $cleaned_customers
