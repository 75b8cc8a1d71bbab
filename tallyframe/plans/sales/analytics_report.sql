WITH product_revenue AS (
  SELECT product, SUM(CAST(quantity AS BIGINT) * price) AS total_revenue FROM order_lines GROUP BY product
),
ranked AS (
  SELECT RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank FROM product_revenue
)
SELECT 'top_products' AS report, COUNT(*) AS rows FROM ranked WHERE revenue_rank <= 3
UNION ALL
SELECT 'top_customer_per_region', COUNT(*) FROM (SELECT DISTINCT region FROM order_lines)
UNION ALL
SELECT 'rolling_revenue', COUNT(*) FROM (SELECT DISTINCT order_date FROM order_lines)
UNION ALL
SELECT 'revenue_trend', COUNT(*) FROM (SELECT DISTINCT order_date FROM order_lines)
