SELECT
    strftime(min(order_date), '%Y-%m') AS period,
    order_year, order_month,
    coalesce(fsum(net_revenue), 0) AS revenue,
    count(order_id) AS order_count,
    row_number() OVER (ORDER BY min(order_date))::INT AS position
FROM $completed_orders
WHERE category = 'Audio' AND order_date IS NOT NULL
GROUP BY order_year, order_month
