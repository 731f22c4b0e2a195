-- The raw orders followed by the feed, renumbered in that order.
SELECT row_number() OVER (ORDER BY is_feed, ingest_seq) AS ingest_seq, * EXCLUDE (is_feed, ingest_seq)
FROM (
    SELECT false AS is_feed, * FROM main.raw_orders
    UNION ALL
    SELECT true, * EXCLUDE (batch_date) FROM order_feed
)
