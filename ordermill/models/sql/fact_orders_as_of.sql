SELECT o.order_id, o.customer_id, o.order_date, o.status, o.net_revenue, h.valid_from, h.city, h.region, h.segment
FROM $fact_orders AS o
LEFT JOIN $customer_history AS h
    ON o.customer_id = h.customer_id AND h.valid_from <= o.order_date::DATE AND o.order_date::DATE < h.valid_to
