SELECT DISTINCT * EXCLUDE (batch_date) FROM order_feed
