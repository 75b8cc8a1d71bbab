WITH per_version AS (
  SELECT order_id, line_no, COUNT(*) AS n, MIN(loaded_at) AS first_t, MAX(loaded_at) AS last_t
  FROM order_lines
  GROUP BY order_id, line_no, order_date, customer_id, region, product, quantity, price, loaded_at
)
SELECT order_id, line_no, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS versions,
       MIN(first_t) AS first_loaded_at, MAX(last_t) AS last_loaded_at
FROM per_version
GROUP BY order_id, line_no
HAVING SUM(n) > 1
