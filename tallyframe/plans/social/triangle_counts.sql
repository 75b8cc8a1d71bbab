WITH edges AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM connections WHERE src <> dst
),
adj AS (SELECT a AS node, b AS neighbor FROM edges UNION ALL SELECT b, a FROM edges),
users AS (SELECT src AS user_id FROM connections UNION SELECT dst FROM connections)
,
closed AS (
  SELECT x.node AS user_id, COUNT(*) AS triangles
  FROM adj x JOIN adj y ON x.node = y.node AND x.neighbor < y.neighbor
  JOIN edges e ON e.a = x.neighbor AND e.b = y.neighbor
  GROUP BY x.node
)
SELECT u.user_id, COALESCE(triangles, 0) AS triangles FROM users u LEFT JOIN closed USING (user_id)
