WITH customer_rows AS (
    SELECT DISTINCT * FROM customer_updates
    WHERE customer_id IS NOT NULL AND batch_date > DATE '2022-01-01'
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY customer_id, batch_date)
), entries AS (
    SELECT *, DATE '2022-01-01' AS batch_date FROM $stg_customers
    UNION ALL BY NAME
    SELECT * FROM $cleaned_customers
), islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY batch_date)
            - row_number() OVER (PARTITION BY customer_id, city, segment ORDER BY batch_date) AS island
    FROM entries
), runs AS (
    SELECT *, min(batch_date) OVER run AS valid_from
    FROM islands
    WINDOW run AS (PARTITION BY customer_id, city, segment, island)
    QUALIFY batch_date = max(batch_date) OVER run
), versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to FROM runs
)
SELECT * FROM $hashed_versions
