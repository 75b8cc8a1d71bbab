WITH calls AS (SELECT DISTINCT * FROM call_records)
SELECT caller, COUNT(*) AS records,
       CAST(COALESCE(SUM(duration_s) FILTER (WHERE record_type = 'voice'), 0) AS BIGINT) AS voice_seconds,
       COUNT(*) FILTER (WHERE record_type = 'sms') AS sms,
       CAST(COALESCE(SUM(data_kb) FILTER (WHERE record_type = 'data'), 0) AS BIGINT) AS data_kb
FROM calls
WHERE started_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY caller
