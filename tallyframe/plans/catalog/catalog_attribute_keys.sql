WITH latest AS (
  SELECT * FROM products
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1
),
current AS (
  SELECT product_id, product_name, category, list_price, attrs, updated_at FROM latest WHERE NOT deleted
)
,
objects AS (
  SELECT product_id, attrs FROM current
  WHERE attrs IS NOT NULL AND json_valid(attrs) AND json_type(attrs) = 'OBJECT'
),
keyed AS (SELECT product_id, unnest(json_keys(attrs)) AS attribute FROM objects)
SELECT attribute, COUNT(DISTINCT product_id) AS products FROM keyed
GROUP BY attribute ORDER BY products DESC, attribute
