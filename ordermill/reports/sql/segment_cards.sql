SELECT
    segment,
    format('{:,}', customers) AS customers_label,
    format('₹{:,}', round_even(avg_spent, 0)::BIGINT) AS avg_spent_label
FROM $segment_summary
