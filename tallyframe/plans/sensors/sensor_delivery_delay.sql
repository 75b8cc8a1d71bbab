WITH readings AS (SELECT DISTINCT * FROM sensor_readings)
SELECT sensor_id, CAST(timezone('UTC', ts) AS DATE) AS day, COUNT(*) AS readings,
       MAX(epoch_us(arrived_at - ts) / 1e6) AS max_delay_seconds,
       COUNT(*) FILTER (WHERE epoch_us(arrived_at - ts) / 1e6 > 600) AS late_readings
FROM readings GROUP BY 1, 2
