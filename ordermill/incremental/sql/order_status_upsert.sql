WITH stored AS $stg_orders, newest AS $newest_feed_orders
SELECT order_id, customer_id, product_id, order_date, amount, status, status AS previous_status, 'kept' AS action
FROM stored ANTI JOIN newest USING (order_id)
UNION ALL
SELECT
    n.order_id, n.customer_id, n.product_id, n.order_date, n.amount, n.status, s.status,
    if(s.order_id IS NULL, 'inserted', 'replaced')
FROM newest AS n
LEFT JOIN stored AS s ON n.order_id = s.order_id
