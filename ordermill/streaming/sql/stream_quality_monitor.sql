SELECT
    batch_date,
    count(*) AS row_count,
    count(*) - count(order_id || customer_id || product_id || nullif(amount::VARCHAR, 'nan') || order_date)
        AS missing_required,
    count(*) - count(*) FILTER (status IN ('completed', 'pending', 'cancelled', 'refunded')) AS unknown_status,
    count(*) FILTER (quantity NOT BETWEEN 1 AND 100 OR nullif(discount::VARCHAR, 'nan')::DOUBLE NOT BETWEEN 0 AND 1)
        AS out_of_range,
    count(*) - count(DISTINCT [order_id]) AS duplicate_ids,
    missing_required = 0 AS source_valid
FROM order_feed
GROUP BY batch_date
