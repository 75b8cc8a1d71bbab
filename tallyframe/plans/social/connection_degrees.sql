WITH edges AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM connections WHERE src <> dst
),
adj AS (SELECT a AS node, b AS neighbor FROM edges UNION ALL SELECT b, a FROM edges),
users AS (SELECT src AS user_id FROM connections UNION SELECT dst FROM connections)
,
deg AS (SELECT node AS user_id, COUNT(*) AS degree FROM adj GROUP BY node),
fol AS (SELECT dst AS user_id, COUNT(DISTINCT src) AS followers FROM connections WHERE src <> dst GROUP BY dst),
fing AS (SELECT src AS user_id, COUNT(DISTINCT dst) AS following FROM connections WHERE src <> dst GROUP BY src)
SELECT u.user_id, COALESCE(degree, 0) AS degree, COALESCE(followers, 0) AS followers, COALESCE(following, 0) AS following
FROM users u LEFT JOIN deg USING (user_id) LEFT JOIN fol USING (user_id) LEFT JOIN fing USING (user_id)
