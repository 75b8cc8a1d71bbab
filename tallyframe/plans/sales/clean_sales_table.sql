WITH latest AS (
  SELECT DISTINCT * FROM order_lines QUALIFY RANK() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1
),
single AS (SELECT * FROM latest QUALIFY COUNT(*) OVER (PARTITION BY order_id, line_no) = 1),
spellings AS (
  SELECT lower(spelling) AS folded, spelling
  FROM (SELECT trim(region, ' ' || chr(9)) AS spelling, COUNT(*) AS n FROM order_lines WHERE region IS NOT NULL GROUP BY 1)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY lower(spelling) ORDER BY n DESC, spelling) = 1
)
SELECT order_id, line_no, order_date, customer_id, spelling AS region, product, quantity, price, loaded_at
FROM single JOIN spellings ON folded = lower(trim(region, ' ' || chr(9)))
WHERE order_date IS NOT NULL AND customer_id IS NOT NULL AND product IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
