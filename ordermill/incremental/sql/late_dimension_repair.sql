WITH late_customers AS (
    SELECT DISTINCT * EXCLUDE (batch_date) FROM customer_updates ANTI JOIN raw_customers USING (customer_id)
), late_products AS (
    SELECT DISTINCT * EXCLUDE (batch_date) FROM product_updates ANTI JOIN raw_products USING (product_id)
), rebuilt AS (
    WITH
        raw_customers AS (FROM main.raw_customers UNION ALL FROM late_customers),
        raw_products AS (FROM main.raw_products UNION ALL FROM late_products)
    FROM $stream_fact_orders
), flagged AS (
    SELECT
        order_id,
        (customer_id IN (SELECT customer_id FROM late_customers)) IS TRUE AS customer_repaired,
        (product_id IN (SELECT product_id FROM late_products)) IS TRUE AS product_repaired,
        city, region, segment, category, brand, net_revenue, cogs, gross_profit
    FROM rebuilt
)
SELECT * FROM flagged WHERE customer_repaired OR product_repaired
