WITH history AS $customer_history
SELECT
    year(later.valid_from)::INT AS move_year,
    quarter(later.valid_from)::INT AS move_quarter,
    earlier.segment AS from_segment,
    later.segment AS to_segment,
    count(*) AS moves,
    count(DISTINCT later.customer_id) AS customers
FROM history AS earlier
JOIN history AS later ON later.customer_id = earlier.customer_id AND later.valid_from = earlier.valid_to
WHERE earlier.segment IS DISTINCT FROM later.segment
GROUP BY ALL
