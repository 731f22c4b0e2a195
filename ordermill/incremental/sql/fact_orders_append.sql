WITH raw_orders AS $orders_with_feed SELECT * FROM $fact_orders
