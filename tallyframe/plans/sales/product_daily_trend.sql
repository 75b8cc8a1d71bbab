WITH daily AS (
  SELECT product, order_date, CAST(SUM(CAST(quantity AS BIGINT) * price) AS BIGINT) AS daily_revenue
  FROM order_lines
  GROUP BY product, order_date
),
compared AS (
  SELECT *, LAG(daily_revenue) OVER (PARTITION BY product ORDER BY order_date NULLS LAST) AS previous_revenue
  FROM daily
)
SELECT product, order_date, daily_revenue, previous_revenue,
       daily_revenue - previous_revenue AS change,
       round(CAST(daily_revenue - previous_revenue AS DOUBLE) * 10000
             / NULLIF(previous_revenue, 0)) / 100 + 0 AS percent_change,
       CASE WHEN daily_revenue - previous_revenue > 0 THEN '↑ GROWTH'
            WHEN daily_revenue - previous_revenue < 0 THEN '↓ DECLINE'
            WHEN daily_revenue - previous_revenue = 0 THEN '→ STABLE'
            ELSE 'N/A' END AS trend
FROM compared
