WITH contains AS (
  SELECT DISTINCT order_id, product FROM order_lines WHERE product IS NOT NULL
)
SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS orders
FROM contains a JOIN contains b ON a.order_id = b.order_id AND a.product < b.product
GROUP BY a.product, b.product
HAVING COUNT(*) >= 2
