WITH carts AS (
  SELECT cart_id, MAX(added_at) AS ordered_at, MIN(customer_id) AS customer_id, COUNT(DISTINCT customer_id) AS customers
  FROM cart_lines GROUP BY cart_id
),
versions AS (SELECT DISTINCT product_id, updated_at, deleted, list_price FROM products),
priced AS (
  SELECT l.cart_id, l.product_id, c.customer_id, c.customers, c.ordered_at, l.quantity,
         (SELECT MAX(v.updated_at) FROM versions v WHERE v.product_id = l.product_id AND v.updated_at <= c.ordered_at) AS version
  FROM cart_lines l JOIN carts c USING (cart_id)
),
checked AS (
  SELECT p.*, v.list_price,
         p.quantity > 0 AND v.product_id IS NOT NULL AND NOT v.deleted AND v.list_price IS NOT NULL AND p.customers <= 1 AS ok
  FROM priced p LEFT JOIN versions v ON v.product_id = p.product_id AND v.updated_at = p.version
)
SELECT cart_id, product_id, ANY_VALUE(customer_id) AS customer_id, ANY_VALUE(ordered_at) AS ordered_at,
       CAST(SUM(quantity) AS BIGINT) AS quantity, ANY_VALUE(list_price) AS unit_price,
       CAST(SUM(quantity) * ANY_VALUE(list_price) AS BIGINT) AS amount
FROM checked
WHERE cart_id NOT IN (SELECT cart_id FROM checked WHERE NOT COALESCE(ok, FALSE))
GROUP BY cart_id, product_id
