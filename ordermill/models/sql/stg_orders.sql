WITH first_copies AS (
    SELECT * FROM raw_orders QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY order_id)
), filled AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(order_date, $iso_pattern) AND order_date NOT LIKE '0000%'
            THEN try_cast(order_date AS TIMESTAMP) END AS order_date,
        nullif(unit_price::VARCHAR, 'nan')::DOUBLE AS unit_price,
        coalesce(nullif(discount::VARCHAR, 'nan')::DOUBLE, 0) AS discount,
        coalesce(nullif(amount::VARCHAR, 'nan')::DOUBLE, 0) AS amount
    )
    FROM first_copies
)
SELECT
    *,
    year(order_date)::INT AS order_year,
    month(order_date)::INT AS order_month,
    quarter(order_date)::INT AS order_quarter,
    dayname(order_date) AS order_dow,
    coalesce(isodow(order_date) >= 6, false) AS is_weekend,
    amount AS revenue,
    amount * 0.35::DOUBLE AS profit
FROM filled
WHERE amount >= 0 AND status IN ('completed', 'pending', 'cancelled', 'refunded')
