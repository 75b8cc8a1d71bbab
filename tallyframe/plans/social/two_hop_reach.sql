WITH edges AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM connections WHERE src <> dst
),
adj AS (SELECT a AS node, b AS neighbor FROM edges UNION ALL SELECT b, a FROM edges),
users AS (SELECT src AS user_id FROM connections UNION SELECT dst FROM connections)
,
reached AS (
  SELECT node AS user_id, neighbor AS other FROM adj
  UNION
  SELECT x.node, y.neighbor FROM adj x JOIN adj y ON x.neighbor = y.node WHERE y.neighbor <> x.node
),
counts AS (SELECT user_id, COUNT(*) AS reach FROM reached GROUP BY user_id)
SELECT u.user_id, COALESCE(reach, 0) AS reach FROM users u LEFT JOIN counts USING (user_id)
