WITH versions AS (
  SELECT DISTINCT product_id, updated_at, list_price FROM products
),
compared AS (
  SELECT *, LAG(list_price) OVER (PARTITION BY product_id ORDER BY updated_at) AS previous_price
  FROM versions
)
SELECT product_id, updated_at, list_price, previous_price,
       list_price - previous_price AS change,
       round(CAST(list_price - previous_price AS DOUBLE) * 10000 / NULLIF(previous_price, 0)) / 100 + 0
         AS percent_change,
       CASE WHEN list_price - previous_price > 0 THEN '↑ GROWTH'
            WHEN list_price - previous_price < 0 THEN '↓ DECLINE'
            WHEN list_price - previous_price = 0 THEN '→ STABLE'
            ELSE 'N/A' END AS trend
FROM compared
