SELECT product_id, product_name, category, list_price, attrs, updated_at, deleted FROM products
