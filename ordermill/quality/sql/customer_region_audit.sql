SELECT
    c.customer_id, c.city, c.region,
    r.region AS expected_region,
    CASE WHEN r.city IS NULL THEN 'unknown_city' WHEN c.region = r.region THEN 'ok' ELSE 'mismatch' END AS verdict
FROM $stg_customers AS c
LEFT JOIN city_regions AS r ON c.city = r.city
