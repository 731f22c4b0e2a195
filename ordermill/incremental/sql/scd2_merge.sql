WITH stored AS $stg_customers, snapshot AS (
    WITH customer_rows AS (
        SELECT DISTINCT * EXCLUDE (batch_date) FROM customer_updates
        WHERE customer_id IS NOT NULL
        QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY customer_id)
    )
    FROM $cleaned_customers
), unmoved AS (
    SELECT customer_id, city, segment FROM stored INTERSECT SELECT customer_id, city, segment FROM snapshot
), versions AS (
    SELECT
        *,
        DATE '2022-01-01' AS valid_from,
        if(customer_id IN (SELECT customer_id FROM snapshot), DATE '2024-04-01', NULL) AS valid_to
    FROM stored ANTI JOIN unmoved USING (customer_id)
    UNION ALL
    SELECT *, if(customer_id IN (SELECT customer_id FROM unmoved), DATE '2022-01-01', DATE '2024-04-01'), NULL
    FROM snapshot
)
SELECT * FROM $hashed_versions
