WITH RECURSIVE edges AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM connections WHERE src <> dst
),
adj AS (SELECT a AS node, b AS neighbor FROM edges UNION ALL SELECT b, a FROM edges),
users AS (SELECT src AS user_id FROM connections UNION SELECT dst FROM connections),
reach(user_id, other) AS (
  SELECT user_id, user_id FROM users
  UNION
  SELECT r.user_id, adj.neighbor FROM reach r JOIN adj ON r.other = adj.node
)
SELECT user_id, MIN(other) AS component_id FROM reach GROUP BY user_id
