WITH versions AS (
  SELECT order_id, line_no, order_date, customer_id, region, product, quantity, price, loaded_at,
         COUNT(*) AS copies
  FROM order_lines
  GROUP BY ALL
),
newest AS (
  SELECT *, MAX(loaded_at) OVER (PARTITION BY order_id, line_no) AS top FROM versions
),
at_top AS (SELECT * FROM newest WHERE loaded_at = top),
conflicting AS (SELECT order_id, line_no FROM at_top GROUP BY order_id, line_no HAVING COUNT(*) > 1)
SELECT order_id, line_no, order_date, customer_id, region, product, quantity, price, loaded_at, copies
FROM at_top JOIN conflicting USING (order_id, line_no)
