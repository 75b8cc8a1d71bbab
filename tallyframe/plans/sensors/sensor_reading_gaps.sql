WITH readings AS (SELECT DISTINCT * FROM sensor_readings)
,
paired AS (
  SELECT sensor_id, LAG(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS gap_start, ts AS gap_end
  FROM readings
)
SELECT sensor_id, gap_start, gap_end, epoch_us(gap_end - gap_start) / 1e6 AS gap_seconds
FROM paired WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 30 MINUTE
