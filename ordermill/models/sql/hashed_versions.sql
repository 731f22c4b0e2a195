-- Gives the rows of versions, which the enclosing statement defines, the shape of the customer dimension.
SELECT
    customer_id, customer_name, email, city, region, segment, signup_date, is_active, valid_from,
    coalesce(valid_to, DATE '9999-12-31') AS valid_to,
    versions.valid_to IS NULL AS is_current,
    sha256(array_to_string(
        [coalesce(length(part) || ':' || part, '-') FOR part IN [customer_name, city, segment]], ''
    )) AS record_hash
FROM versions
