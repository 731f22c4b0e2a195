WITH labels AS (
    SELECT
        format('{:,}', count(*)) AS total_orders,
        format('₹{:.1f}M', coalesce(fsum(net_revenue), 0) / 1e6) AS total_revenue,
        format('₹{:,}', round_even(favg(net_revenue), 0)::BIGINT) AS avg_order_value,
        format('{:,}', count(DISTINCT customer_id)) AS unique_customers,
        (SELECT format('{:.1f}%', cancellation_pct) FROM $cancellation_rate) AS cancellation_rate
    FROM $completed_orders
)
SELECT card, label FROM labels UNPIVOT INCLUDE NULLS (label FOR card IN (COLUMNS(*)))
