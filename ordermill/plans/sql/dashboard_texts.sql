WITH cards AS (
    SELECT
        format('{:,}', total_orders) AS total_orders,
        format('₹{:.1f}M', total_revenue / 1e6) AS total_revenue,
        format('₹{:,}', round_even(avg_order_value, 0)::BIGINT) AS avg_order_value,
        format('{:,}', unique_customers) AS unique_customers,
        (SELECT format('{:.1f}%', cancellation_pct) FROM $cancellation_rate) AS cancellation_rate
    FROM $kpis
), products AS (
    SELECT position, product_id, category, brand, total_orders::VARCHAR AS total_orders, revenue_label, margin_label
    FROM $top_products
), segments AS (
    SELECT
        row_number() OVER (ORDER BY segment)::INT AS position,
        segment || ' Customers' AS title,
        customers_label AS customers,
        'Avg ' || avg_spent_label AS avg_spent
    FROM $segment_cards
)
FROM (
    SELECT dimension AS widget, position + 1 AS position, 'choice' AS field, value AS label FROM $filter_options
    UNION ALL
    SELECT unnest(['year', 'region', 'category']), 1, 'choice', 'All'
    UNION ALL
    SELECT 'kpi_cards', 1, field, label FROM cards UNPIVOT INCLUDE NULLS (label FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'top_products', position, field, label
    FROM products UNPIVOT INCLUDE NULLS (label FOR field IN (COLUMNS(* EXCLUDE (position))))
    UNION ALL
    SELECT 'segments', position, field, label
    FROM segments UNPIVOT INCLUDE NULLS (label FOR field IN (COLUMNS(* EXCLUDE (position))))
)
WHERE EXISTS (FROM $stg_orders)
