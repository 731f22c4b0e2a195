WITH versions AS (SELECT *, DATE '2022-01-01' AS valid_from, NULL::DATE AS valid_to FROM $stg_customers)
SELECT * FROM $hashed_versions
