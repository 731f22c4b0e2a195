-- Cleans every row of customer_rows, which the enclosing statement defines.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(customer_name, '\A[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+\z', '', 'g') AS customer_name,
        regexp_replace(email, '\A[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+\z', '', 'g') AS email
    )
    FROM customer_rows
)
SELECT * REPLACE (
    CASE WHEN customer_name = '' THEN '' ELSE array_to_string(
        [
            upper(run[1]) || lower(regexp_replace(run[2:], 'Σ\z', 'ς'))
            FOR run IN regexp_extract_all(customer_name, '\p{L}+|\P{L}')
        ],
        ''
    ) END AS customer_name,
    lower(email) AS email,
    CASE WHEN regexp_full_match(signup_date, $iso_pattern) AND signup_date NOT LIKE '0000%'
        THEN try_cast(signup_date AS TIMESTAMP) END AS signup_date,
    coalesce(is_active, true) AS is_active
)
FROM stripped
