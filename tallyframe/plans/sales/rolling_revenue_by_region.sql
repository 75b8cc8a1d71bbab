WITH daily AS (
  SELECT region, order_date, CAST(SUM(CAST(quantity AS BIGINT) * price) AS BIGINT) AS daily_revenue
  FROM order_lines
  GROUP BY region, order_date
)
SELECT region, order_date, daily_revenue,
       AVG(daily_revenue) OVER (PARTITION BY region ORDER BY order_date NULLS LAST
                                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7day_avg
FROM daily
