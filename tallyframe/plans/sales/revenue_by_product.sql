SELECT product, CAST(SUM(CAST(quantity AS BIGINT) * price) AS BIGINT) AS total_revenue
FROM order_lines
GROUP BY product
