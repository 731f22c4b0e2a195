SELECT
    later.segment,
    if(earlier.customer_id IS NULL, 'absent', coalesce(earlier.clv_bucket, 'none')) AS bucket_before,
    coalesce(later.clv_bucket, 'none') AS bucket_after,
    count(*) AS customers,
    coalesce(fsum(earlier.total_spent), 0) AS spent_before,
    fsum(later.total_spent) AS spent_after
FROM (WITH raw_orders AS $orders_with_feed FROM $mart_customer_segments) AS later
LEFT JOIN $mart_customer_segments AS earlier ON earlier.customer_id = later.customer_id
GROUP BY ALL
