WITH readings AS (SELECT DISTINCT * FROM sensor_readings)
SELECT sensor_id, ts, value,
       AVG(value) OVER (PARTITION BY sensor_id ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_avg
FROM readings WHERE value IS NOT NULL AND NOT isnan(value)
