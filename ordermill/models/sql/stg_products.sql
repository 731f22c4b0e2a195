WITH product_rows AS (
    SELECT * FROM raw_products QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY product_id)
)
SELECT * FROM $cleaned_products
