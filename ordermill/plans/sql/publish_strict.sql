WITH offers AS (
    SELECT 1 AS attempt, * FROM $publish_job
    UNION ALL
    SELECT 2, * FROM (WITH raw_orders AS $orders_with_feed FROM $publish_job)
), decided AS (
    SELECT
        attempt, table_name,
        published_rows AS offered_rows,
        failed AS failed_checks,
        sum(failed) OVER (PARTITION BY attempt) = 0 AS published
    FROM offers
)
SELECT
    *,
    last_value(if(published, offered_rows, NULL) IGNORE NULLS) OVER (PARTITION BY table_name ORDER BY attempt)
        AS visible_rows
FROM decided
