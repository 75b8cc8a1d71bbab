WITH versions AS (
  SELECT product_name, updated_at, arg_min(category, product_id) AS category, MIN(product_id) AS product_id
  FROM products WHERE NOT deleted GROUP BY product_name, updated_at
),
priced AS (
  SELECT v.*, (SELECT ANY_VALUE(p.list_price) FROM products p
               WHERE NOT p.deleted AND p.product_id = v.product_id AND p.updated_at = v.updated_at AND p.product_name = v.product_name) AS list_price
  FROM versions v
),
lines AS (
  SELECT l.*, CAST(l.quantity AS BIGINT) * l.price AS revenue, v.category, v.list_price
  FROM order_lines l ASOF LEFT JOIN priced v ON l.product = v.product_name AND CAST(l.order_date AS TIMESTAMP) >= v.updated_at
)
SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS lines,
       CAST(COALESCE(SUM(revenue), 0) AS BIGINT) AS revenue,
       CAST(COALESCE(SUM(CASE WHEN price IS NOT NULL THEN CAST(quantity AS BIGINT) * list_price END), 0) AS BIGINT) AS list_revenue,
       (SUM(CASE WHEN revenue IS NOT NULL AND list_price IS NOT NULL THEN CAST(quantity AS BIGINT) * list_price END)
        - SUM(CASE WHEN list_price IS NOT NULL THEN revenue END))
       / NULLIF(CAST(SUM(CASE WHEN price IS NOT NULL THEN CAST(quantity AS BIGINT) * list_price END) AS DOUBLE), 0) * 100 AS discount_percent
FROM lines GROUP BY ALL
