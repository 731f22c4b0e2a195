SELECT
    o.order_id, o.customer_id, o.product_id,
    strftime(o.order_date, '%Y%m%d')::INT AS date_id,
    o.order_date, o.order_year, o.order_month, o.order_quarter, o.quantity, o.unit_price, o.discount,
    o.unit_price * o.quantity * o.discount AS discount_amount,
    o.amount AS gross_revenue,
    gross_revenue - discount_amount AS net_revenue,
    p.cost * o.quantity AS cogs,
    net_revenue - cogs AS gross_profit,
    o.status, o.payment_method, c.city, c.region, c.segment, p.category, p.brand, o.is_weekend
FROM $stg_orders AS o
LEFT JOIN $stg_customers AS c ON o.customer_id = c.customer_id
LEFT JOIN $stg_products AS p ON o.product_id = p.product_id
