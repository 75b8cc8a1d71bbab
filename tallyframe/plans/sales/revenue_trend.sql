WITH daily AS (
  SELECT order_date, CAST(SUM(CAST(quantity AS BIGINT) * price) AS BIGINT) AS daily_revenue
  FROM order_lines
  GROUP BY order_date
),
compared AS (
  SELECT order_date, daily_revenue,
         LAG(daily_revenue) OVER (ORDER BY order_date NULLS LAST) AS previous_day_revenue
  FROM daily
)
SELECT order_date, daily_revenue, previous_day_revenue,
       daily_revenue - previous_day_revenue AS day_over_day_change,
       round(CAST(daily_revenue - previous_day_revenue AS DOUBLE) * 10000
             / NULLIF(previous_day_revenue, 0)) / 100 + 0 AS percent_change,
       CASE WHEN daily_revenue - previous_day_revenue > 0 THEN '↑ GROWTH'
            WHEN daily_revenue - previous_day_revenue < 0 THEN '↓ DECLINE'
            WHEN daily_revenue - previous_day_revenue = 0 THEN '→ STABLE'
            ELSE 'N/A' END AS trend
FROM compared
ORDER BY order_date NULLS LAST
