WITH days AS (
    SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS full_date
)
SELECT * FROM $described_days
