WITH edges AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM connections WHERE src <> dst
),
adj AS (SELECT a AS node, b AS neighbor FROM edges UNION ALL SELECT b, a FROM edges),
users AS (SELECT src AS user_id FROM connections UNION SELECT dst FROM connections),
mutual AS (
  SELECT x.neighbor AS a, y.neighbor AS b, COUNT(*) AS mutual_count
  FROM adj x JOIN adj y ON x.node = y.node AND x.neighbor < y.neighbor
  GROUP BY 1, 2
)
,
unconnected AS (SELECT m.* FROM mutual m ANTI JOIN edges e ON m.a = e.a AND m.b = e.b),
both_ways AS (
  SELECT a AS user_id, b AS candidate, mutual_count FROM unconnected
  UNION ALL SELECT b, a, mutual_count FROM unconnected
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate) AS rank
  FROM both_ways
)
SELECT user_id, candidate, mutual_count, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 3
