WITH RECURSIVE edges AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM connections WHERE src <> dst
),
adj AS (SELECT a AS node, b AS neighbor FROM edges UNION ALL SELECT b, a FROM edges),
bfs(user_id, hops) AS (
  SELECT CAST(1 AS BIGINT), 0
  UNION
  SELECT adj.neighbor, bfs.hops + 1 FROM bfs JOIN adj ON bfs.user_id = adj.node
  WHERE bfs.hops < (SELECT COUNT(*) FROM (SELECT src FROM connections UNION SELECT dst FROM connections))
)
SELECT user_id, CAST(MIN(hops) AS INTEGER) AS hops FROM bfs GROUP BY user_id
