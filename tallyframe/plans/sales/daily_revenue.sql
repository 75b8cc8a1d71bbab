SELECT order_date, CAST(SUM(CAST(quantity AS BIGINT) * price) AS BIGINT) AS daily_revenue
FROM order_lines
GROUP BY order_date
