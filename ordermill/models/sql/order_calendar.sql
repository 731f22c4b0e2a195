WITH span AS (
    SELECT
        least(min(order_date)::DATE, DATE '2022-01-01') AS first_day,
        greatest(max(order_date)::DATE, DATE '2024-12-31') AS last_day
    FROM $stg_orders
), days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS full_date FROM span
)
SELECT * FROM $described_days
