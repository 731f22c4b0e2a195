SELECT * REPLACE (
    strftime(first_order, '%Y-%m-%d %H:%M:%S') AS first_order,
    strftime(last_order, '%Y-%m-%d %H:%M:%S') AS last_order
)
FROM $mart_customer_segments
