WITH readings AS (
  SELECT DISTINCT ON (sensor_id, ts) sensor_id, ts, value FROM sensor_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND value <> -999.0
),
pairs AS (
  SELECT *, LEAD(ts) OVER w AS next_ts, LEAD(value) OVER w AS next_value
  FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)
),
grid AS (
  SELECT *, UNNEST(generate_series(time_bucket(INTERVAL 15 MINUTE, ts),
                                   CASE WHEN next_ts - ts <= INTERVAL 30 MINUTE THEN next_ts ELSE ts END,
                                   INTERVAL 15 MINUTE)) AS grid_time
  FROM pairs
)
SELECT sensor_id, grid_time,
       CASE WHEN grid_time = ts THEN value
            ELSE value + (next_value - value) * (epoch_us(grid_time) - epoch_us(ts)) / (epoch_us(next_ts) - epoch_us(ts)) END AS value
FROM grid
WHERE grid_time = ts OR (grid_time > ts AND grid_time < next_ts)
