WITH latest AS (
  SELECT * FROM products
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1
),
current AS (
  SELECT product_id, product_name, category, list_price, attrs, updated_at FROM latest WHERE NOT deleted
)
SELECT * FROM current
