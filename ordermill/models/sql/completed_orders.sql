-- The completed orders, with revenue and profit at six decimals for exact sums.
SELECT *, net_revenue::DECIMAL(24, 6) AS exact_revenue, gross_profit::DECIMAL(24, 6) AS exact_profit
FROM $fact_orders
WHERE status = 'completed'
