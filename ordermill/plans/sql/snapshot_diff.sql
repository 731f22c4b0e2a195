SELECT
    later.product_id,
    if(earlier.product_id IS NULL, 'added', 'changed') AS change_type,
    earlier.total_orders AS orders_before,
    later.total_orders AS orders_after,
    earlier.total_revenue AS revenue_before,
    later.total_revenue AS revenue_after,
    earlier.revenue_rank AS rank_before,
    later.revenue_rank AS rank_after
FROM (WITH raw_orders AS $orders_with_feed FROM $mart_product_performance) AS later
LEFT JOIN $mart_product_performance AS earlier ON earlier.product_id = later.product_id
WHERE (orders_before, revenue_before, rank_before) IS DISTINCT FROM (orders_after, revenue_after, rank_after)
