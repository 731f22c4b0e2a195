SELECT
    count(*) AS total_orders,
    count(*) FILTER (status = 'cancelled') AS cancelled_orders,
    cancelled_orders / nullif(total_orders, 0) * 100 AS cancellation_pct
FROM $stg_orders
