WITH raw_orders AS $feed_as_orders SELECT * FROM $fact_orders
