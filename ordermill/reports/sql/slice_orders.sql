SELECT order_id, customer_id, product_id, order_date, quantity, payment_method, net_revenue
FROM $completed_orders
WHERE order_year = 2023 AND region = 'Coast' AND category = 'Audio'
