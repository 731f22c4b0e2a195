SELECT status, count(order_id) AS order_count FROM $stg_orders GROUP BY status
