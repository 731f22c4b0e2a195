SELECT
    order_year, status,
    count(*) AS order_count,
    coalesce(fsum(net_revenue), 0) AS revenue,
    coalesce(fsum(gross_profit), 0) AS profit
FROM (
    FROM $fact_orders WHERE order_year IS DISTINCT FROM 2023
    UNION ALL
    FROM $fact_orders_append WHERE order_year = 2023
)
GROUP BY order_year, status
