WITH orders AS $completed_orders, segments AS $segment_summary, kpis AS (
    SELECT
        count(*)::DOUBLE AS total_orders,
        coalesce(fsum(net_revenue), 0) AS total_revenue,
        favg(net_revenue) AS avg_order_value,
        count(DISTINCT customer_id)::DOUBLE AS unique_customers
    FROM orders
), breakdowns AS (
    SELECT widget, label, coalesce(sum(exact_revenue), 0)::DOUBLE AS revenue, count(order_id) AS order_count
    FROM (
        UNPIVOT (
            SELECT
                order_id, exact_revenue,
                strftime(order_date, '%Y-%m') AS monthly_trend,
                region AS revenue_by_region,
                payment_method AS revenue_by_payment,
                category AS top_categories
            FROM orders
        )
        ON COLUMNS(* EXCLUDE (order_id, exact_revenue)) INTO NAME widget VALUE label
    )
    GROUP BY widget, label
    QUALIFY widget <> 'top_categories' OR row_number() OVER (PARTITION BY widget ORDER BY revenue DESC, label) <= 8
), widgets AS (
    SELECT 'kpis' AS widget, label, value FROM kpis UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
    UNION ALL SELECT 'cancellation_rate', 'cancellation_pct', cancellation_pct FROM $cancellation_rate
    UNION ALL SELECT widget, label, revenue FROM breakdowns
    UNION ALL SELECT 'monthly_orders', label, order_count FROM breakdowns WHERE widget = 'monthly_trend'
    UNION ALL SELECT 'status_distribution', status, order_count FROM $status_distribution
    UNION ALL SELECT 'top_products', product_id, total_revenue FROM $top_products
    UNION ALL SELECT 'segment_summary', segment, avg_spent FROM segments
    UNION ALL SELECT 'segment_customers', segment, customers FROM segments
)
SELECT * FROM widgets WHERE EXISTS $stg_orders
