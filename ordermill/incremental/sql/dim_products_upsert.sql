WITH stored AS $dim_products, newest AS (
    WITH product_rows AS (
        SELECT DISTINCT * FROM product_updates
        WHERE product_id IS NOT NULL
        QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY product_id)
    )
    SELECT product_id, product_name, category, brand, price, cost, margin, is_available FROM $cleaned_products
), changed AS (
    FROM newest EXCEPT FROM stored
)
SELECT *, 'unchanged' AS action FROM stored ANTI JOIN changed USING (product_id)
UNION ALL
SELECT *, if(product_id IN (SELECT product_id FROM stored), 'updated', 'inserted') FROM changed
