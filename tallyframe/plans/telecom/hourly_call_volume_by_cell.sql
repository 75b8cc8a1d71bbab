WITH calls AS (SELECT DISTINCT * FROM call_records)
SELECT cell_id, date_trunc('hour', timezone('UTC', started_at)) AS hour, COUNT(*) AS records,
       CAST(COALESCE(SUM(duration_s) FILTER (WHERE record_type = 'voice'), 0) AS BIGINT) AS voice_seconds,
       CAST(COALESCE(SUM(data_kb) FILTER (WHERE record_type = 'data'), 0) AS BIGINT) AS data_kb,
       COUNT(DISTINCT caller) AS callers
FROM calls GROUP BY 1, 2
