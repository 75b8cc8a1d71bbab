-- Customers whose revenue in a region equals the region's largest.
WITH earned AS (
  SELECT region, customer_id, CAST(SUM(quantity::BIGINT * price) AS BIGINT) AS amount
  FROM order_lines
  GROUP BY ALL
),
largest AS (SELECT region, MAX(amount) AS amount FROM earned GROUP BY region)
SELECT e.customer_id, e.region, e.amount AS total_revenue, 1::BIGINT AS revenue_rank,
       CASE WHEN COALESCE(e.amount, 0) < 10000 THEN 'LOW_VALUE'
            WHEN e.amount < 20000 THEN 'MEDIUM_VALUE'
            ELSE 'HIGH_VALUE' END AS customer_segment
FROM earned e
JOIN largest m ON e.region IS NOT DISTINCT FROM m.region AND e.amount IS NOT DISTINCT FROM m.amount
