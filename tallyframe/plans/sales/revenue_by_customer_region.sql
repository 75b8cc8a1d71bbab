SELECT customer_id, region,
       CAST(SUM(CAST(quantity AS BIGINT) * price) AS BIGINT) AS total_revenue,
       COUNT(*) AS order_count
FROM order_lines
GROUP BY customer_id, region
