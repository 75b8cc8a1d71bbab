WITH calls AS (SELECT DISTINCT * FROM call_records)
,
pairs AS (
  SELECT caller, callee, COUNT(*) AS records FROM calls
  WHERE record_type IN ('voice', 'sms') AND callee IS NOT NULL
  GROUP BY caller, callee
),
ranked AS (SELECT *, RANK() OVER (PARTITION BY caller ORDER BY records DESC) AS callee_rank FROM pairs)
SELECT caller, callee, records, CAST(callee_rank AS BIGINT) AS callee_rank FROM ranked WHERE callee_rank <= 3
