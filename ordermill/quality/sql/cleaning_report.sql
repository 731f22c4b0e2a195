WITH pairs AS (
    SELECT 'stg_orders' AS table_name, unnest([
        ('order_date', raw.order_date, if(staged.order_date IS NULL, NULL, raw.order_date)),
        ('discount', nullif(raw.discount::VARCHAR, 'nan'), staged.discount::VARCHAR),
        ('amount', nullif(raw.amount::VARCHAR, 'nan'), staged.amount::VARCHAR)
    ]) AS pair
    FROM raw_orders AS raw JOIN $stg_orders AS staged USING (ingest_seq)
    UNION ALL
    SELECT 'stg_customers', unnest([
        ('customer_name', raw.customer_name, staged.customer_name),
        ('email', raw.email, staged.email),
        ('signup_date', raw.signup_date, if(staged.signup_date IS NULL, NULL, raw.signup_date)),
        ('is_active', raw.is_active::VARCHAR, staged.is_active::VARCHAR)
    ])
    FROM raw_customers AS raw JOIN $stg_customers AS staged USING (ingest_seq)
    UNION ALL
    SELECT 'stg_products', unnest([
        ('price', nullif(raw.price::VARCHAR, 'nan'), staged.price::VARCHAR),
        ('cost', nullif(raw.cost::VARCHAR, 'nan'), staged.cost::VARCHAR),
        ('is_available', raw.is_available::VARCHAR, staged.is_available::VARCHAR)
    ])
    FROM raw_products AS raw JOIN $stg_products AS staged USING (ingest_seq)
), cleaned_columns AS (
    SELECT 'stg_orders' AS table_name, unnest(['order_date', 'discount', 'amount']) AS column_name
    UNION ALL SELECT 'stg_customers', unnest(['customer_name', 'email', 'signup_date', 'is_active'])
    UNION ALL SELECT 'stg_products', unnest(['price', 'cost', 'is_available'])
)
SELECT
    table_name, column_name,
    count(pair) AS row_count,
    count(*) FILTER (pair[2] IS NULL AND pair[3] IS NOT NULL) AS filled,
    count(*) FILTER (pair[2] <> pair[3]) AS corrected,
    count(*) FILTER (pair[2] IS NOT NULL AND pair[3] IS NULL) AS unreadable
FROM cleaned_columns
LEFT JOIN (SELECT *, pair[1] AS column_name FROM pairs) USING (table_name, column_name)
GROUP BY table_name, column_name
