-- A product is among the top three if fewer than three products earned strictly more.
WITH earned AS (
  SELECT product, CAST(SUM(quantity::BIGINT * price) AS BIGINT) AS total_revenue
  FROM order_lines
  GROUP BY ALL
)
SELECT mine.product, mine.total_revenue, 1 + COUNT(more.total_revenue) AS revenue_rank
FROM earned mine
LEFT JOIN earned more
  ON more.total_revenue > mine.total_revenue
  OR (mine.total_revenue IS NULL AND more.total_revenue IS NOT NULL)
GROUP BY mine.product, mine.total_revenue
HAVING COUNT(more.total_revenue) < 3
ORDER BY 3, 1 NULLS LAST
