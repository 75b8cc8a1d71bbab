SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(SUM(CAST(quantity AS BIGINT) * price) AS BIGINT) AS revenue,
       COUNT(*) AS lines,
       COUNT(DISTINCT order_id) AS orders
FROM order_lines
GROUP BY region, CAST(date_trunc('month', order_date) AS DATE)
