WITH readings AS (SELECT DISTINCT * FROM sensor_readings)
SELECT sensor_id, date_trunc('hour', timezone('UTC', ts)) AS window_start,
       COUNT(value) FILTER (WHERE NOT isnan(value)) AS readings,
       MIN(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       MAX(value) FILTER (WHERE NOT isnan(value)) AS max_value,
       AVG(value) FILTER (WHERE NOT isnan(value)) AS avg_value
FROM readings GROUP BY 1, 2
