SELECT product_id, product_name, category, brand, price, cost, margin, is_available FROM $stg_products
