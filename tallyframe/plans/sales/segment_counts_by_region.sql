WITH segments AS (
  SELECT region, total_revenue,
         CASE WHEN total_revenue >= 20000 THEN 'HIGH_VALUE'
              WHEN total_revenue >= 10000 THEN 'MEDIUM_VALUE'
              ELSE 'LOW_VALUE' END AS customer_segment
  FROM (
    SELECT customer_id, region, SUM(CAST(quantity AS BIGINT) * price) AS total_revenue
    FROM order_lines
    GROUP BY customer_id, region
  )
)
SELECT region, customer_segment, COUNT(*) AS customers,
       CAST(COALESCE(SUM(total_revenue), 0) AS BIGINT) AS segment_revenue
FROM segments
GROUP BY region, customer_segment
ORDER BY region NULLS LAST, customers DESC, customer_segment
