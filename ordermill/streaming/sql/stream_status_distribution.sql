SELECT status, count(order_id) AS order_count, coalesce(fsum(amount), 0) AS total_amount
FROM (VALUES ('completed'), ('pending'), ('cancelled'), ('refunded')) AS statuses(status)
LEFT JOIN $newest_feed_orders USING (status)
GROUP BY status
