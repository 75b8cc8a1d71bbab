WITH per_product AS (
  SELECT region, product, CAST(SUM(CAST(quantity AS BIGINT) * price) AS BIGINT) AS total_revenue
  FROM order_lines
  GROUP BY region, product
),
ranked AS (
  SELECT *, RANK() OVER (PARTITION BY region ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank
  FROM per_product
)
SELECT region, product, total_revenue, CAST(revenue_rank AS BIGINT) AS revenue_rank
FROM ranked
WHERE revenue_rank <= 3
