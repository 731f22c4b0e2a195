SELECT
    order_year, order_month, region,
    earlier.total_orders AS orders_before,
    later.total_orders AS orders_after,
    earlier.total_revenue AS revenue_before,
    later.total_revenue AS revenue_after
FROM $monthly_revenue_incremental AS later
LEFT JOIN $mart_monthly_revenue AS earlier USING (order_year, order_month, region)
