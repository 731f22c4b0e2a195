-- Describes every full_date of days, which the enclosing statement defines.
SELECT
    strftime(full_date, '%Y%m%d')::INT AS date_id,
    full_date,
    year(full_date)::INT AS year,
    quarter(full_date)::INT AS quarter,
    month(full_date)::INT AS month,
    monthname(full_date) AS month_name,
    weekofyear(full_date)::INT AS week,
    day(full_date)::INT AS day,
    dayname(full_date) AS day_name,
    isodow(full_date) >= 6 AS is_weekend,
    month(full_date + 1) <> month(full_date) AS is_month_end,
    quarter(full_date + 1) <> quarter(full_date) AS is_quarter_end
FROM days
