SELECT customer_id, region, total_revenue,
       CASE WHEN total_revenue >= 20000 THEN 'HIGH_VALUE'
            WHEN total_revenue >= 10000 THEN 'MEDIUM_VALUE'
            ELSE 'LOW_VALUE' END AS customer_segment
FROM (
  SELECT customer_id, region, CAST(SUM(CAST(quantity AS BIGINT) * price) AS BIGINT) AS total_revenue
  FROM order_lines
  GROUP BY customer_id, region
)
