WITH readings AS (SELECT DISTINCT * FROM sensor_readings),
arrivals AS (SELECT arrived_at, MAX(ts) AS newest_here FROM readings GROUP BY arrived_at),
prefix AS (
  SELECT arrived_at,
         MAX(newest_here) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM arrivals
)
SELECT r.sensor_id, r.ts, r.value, r.arrived_at, p.newest_before,
       epoch_us(p.newest_before - r.ts) / 1e6 AS lateness_seconds,
       date_trunc('hour', timezone('UTC', r.ts)) AS window_start
FROM readings r JOIN prefix p USING (arrived_at)
WHERE p.newest_before - r.ts > INTERVAL 10 MINUTE
