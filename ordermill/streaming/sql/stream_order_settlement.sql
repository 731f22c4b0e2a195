SELECT
    order_id,
    arg_min(batch_date, ingest_seq) AS pending_date,
    coalesce(arg_min(status, ingest_seq) FILTER (status <> 'pending'), 'pending') AS outcome,
    arg_min(batch_date, ingest_seq) FILTER (status <> 'pending') AS settled_date,
    (settled_date - pending_date)::INT AS days_pending
FROM order_feed
WHERE order_id IS NOT NULL AND status IN ('completed', 'pending', 'cancelled', 'refunded')
GROUP BY order_id
HAVING arg_min(status, ingest_seq) = 'pending'
