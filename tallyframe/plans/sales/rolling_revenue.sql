WITH daily AS (
  SELECT order_date, CAST(SUM(CAST(quantity AS BIGINT) * price) AS BIGINT) AS daily_revenue
  FROM order_lines
  GROUP BY order_date
)
SELECT order_date, daily_revenue,
       AVG(daily_revenue) OVER (ORDER BY order_date NULLS LAST
                                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7day_avg
FROM daily
ORDER BY order_date NULLS LAST
