SELECT
    product_id,
    row_number() OVER (ORDER BY total_revenue DESC, product_id)::INT AS position,
    category, brand, total_orders, total_revenue, profit_margin_pct,
    format('₹{:,}', round_even(total_revenue, 0)::BIGINT) AS revenue_label,
    format('{:.1f}%', profit_margin_pct) AS margin_label
FROM $mart_product_performance
QUALIFY position <= 10
