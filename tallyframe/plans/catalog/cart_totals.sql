WITH latest AS (
  SELECT * FROM products
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1
),
current AS (
  SELECT product_id, product_name, category, list_price, attrs, updated_at FROM latest WHERE NOT deleted
),
priced AS (SELECT product_id, list_price FROM current WHERE list_price IS NOT NULL),
totals AS (
  SELECT c.cart_id, COUNT(*) AS lines, CAST(SUM(c.quantity) AS BIGINT) AS units,
         COUNT(p.list_price) AS priced_lines,
         CAST(COALESCE(SUM(CAST(c.quantity AS BIGINT) * p.list_price), 0) AS BIGINT) AS total
  FROM cart_lines c LEFT JOIN priced p USING (product_id)
  GROUP BY c.cart_id
)
SELECT * FROM totals
