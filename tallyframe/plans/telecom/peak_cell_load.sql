WITH sessions AS (
  SELECT DISTINCT ON (record_id) cell_id, started_at AS a, started_at + to_seconds(duration_s) AS b
  FROM call_records WHERE record_type IN ('voice', 'data') AND duration_s > 0
),
pieces AS (
  SELECT cell_id, CAST(d AS DATE) AS day, GREATEST(a, d) AS a, LEAST(b, d + INTERVAL 1 DAY) AS b
  FROM (SELECT *, UNNEST(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d FROM sessions)
),
moments AS (
  SELECT m.cell_id, m.day, m.a AS moment, COUNT(*) AS active
  FROM (SELECT DISTINCT cell_id, day, a FROM pieces) m
  JOIN pieces p ON p.cell_id = m.cell_id AND p.day = m.day AND p.a <= m.a AND m.a < p.b
  GROUP BY m.cell_id, m.day, m.a
)
SELECT cell_id, day, active AS peak_sessions, moment AS peak_at
FROM moments
QUALIFY ROW_NUMBER() OVER (PARTITION BY cell_id, day ORDER BY active DESC, moment) = 1
