SELECT CASE
    WHEN NOT (SELECT bool_and(landed) FROM $ingest_job) THEN 'invalid_source'
    WHEN NOT EXISTS $stg_orders THEN 'empty_fact'
    ELSE 'published'
END
