WITH readings AS (SELECT DISTINCT * FROM sensor_readings)
SELECT sensor_id, ts, value, unit FROM readings
WHERE value IS NOT NULL AND NOT isnan(value)
QUALIFY ROW_NUMBER() OVER (PARTITION BY sensor_id ORDER BY ts DESC) = 1
