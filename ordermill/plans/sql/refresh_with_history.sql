WITH updated_customers AS (
    WITH newest AS (
        SELECT DISTINCT * EXCLUDE (batch_date) FROM customer_updates
        WHERE customer_id IS NOT NULL
        QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY customer_id)
    )
    FROM raw_customers ANTI JOIN newest USING (customer_id) UNION ALL BY NAME FROM newest
), first_fact AS $fact_orders, second_fact AS (
    WITH raw_customers AS (FROM updated_customers) FROM $fact_orders
)
SELECT
    v.*,
    (
        SELECT count(*) FROM first_fact AS f
        WHERE f.customer_id = v.customer_id
            AND f.city IS NOT DISTINCT FROM v.city AND f.segment IS NOT DISTINCT FROM v.segment
    ) AS orders_before,
    (
        SELECT count(*) FROM second_fact AS f
        WHERE f.customer_id = v.customer_id
            AND f.city IS NOT DISTINCT FROM v.city AND f.segment IS NOT DISTINCT FROM v.segment
    ) AS orders_after
FROM $scd2_merge AS v
