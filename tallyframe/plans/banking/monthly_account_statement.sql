WITH versions AS (SELECT DISTINCT entry_id, account_id, booked_at, amount, channel, memo FROM ledger_entries),
single AS (SELECT entry_id FROM versions GROUP BY entry_id HAVING COUNT(*) = 1),
ledger AS (SELECT v.* FROM versions v JOIN single USING (entry_id))
,
monthly AS (
  SELECT account_id, CAST(date_trunc('month', timezone('UTC', booked_at)) AS DATE) AS month,
         COUNT(*) AS entries, SUM(amount) AS amount
  FROM ledger GROUP BY 1, 2
)
SELECT account_id, month, entries, CAST(amount AS BIGINT) AS amount,
       CAST(SUM(amount) OVER (PARTITION BY account_id ORDER BY month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM monthly
