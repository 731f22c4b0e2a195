SELECT
    order_id, product_id, unit_price,
    price AS list_price,
    amount,
    unit_price * quantity * (1 - discount) AS expected_amount,
    coalesce(abs(unit_price - price) > 0.015, false) AS price_differs,
    coalesce(abs(amount - expected_amount) > 0.015, false) AS amount_differs
FROM $stg_orders JOIN $stg_products USING (product_id)
WHERE price_differs OR amount_differs
