WITH customer_revenue AS (
  SELECT customer_id, region,
         CAST(SUM(CAST(quantity AS BIGINT) * price) AS BIGINT) AS total_revenue,
         COUNT(*) AS order_count
  FROM order_lines
  GROUP BY customer_id, region
)
SELECT region, customer_id, total_revenue, order_count,
       CAST(RANK() OVER (PARTITION BY region ORDER BY total_revenue DESC NULLS LAST) AS BIGINT) AS revenue_rank,
       CAST(ROW_NUMBER() OVER (PARTITION BY region
                               ORDER BY total_revenue DESC NULLS LAST, customer_id ASC NULLS LAST) AS BIGINT) AS position
FROM customer_revenue
