WITH versions AS (
    SELECT 'v0' AS request, 0::BIGINT AS version, * FROM $fact_orders
    UNION ALL
    SELECT 'v1', 1, * FROM (
        WITH order_feed AS (FROM main.order_feed WHERE batch_date < DATE '2024-02-01') FROM $fact_orders_append
    )
    UNION ALL
    SELECT 'latest', 2, * FROM $fact_orders_append
)
SELECT request, status, version, count(*) AS order_count, coalesce(fsum(net_revenue), 0) AS revenue
FROM versions
GROUP BY request, status, version
