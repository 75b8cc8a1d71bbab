WITH latest AS (
  SELECT * FROM products
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1
),
current AS (SELECT product_id, list_price FROM latest WHERE NOT deleted)
SELECT c.cart_id, c.customer_id, c.product_id, c.quantity, c.added_at,
       CASE WHEN p.product_id IS NULL THEN 'not_in_catalog' ELSE 'no_list_price' END AS reason
FROM cart_lines c LEFT JOIN current p USING (product_id)
WHERE p.list_price IS NULL
