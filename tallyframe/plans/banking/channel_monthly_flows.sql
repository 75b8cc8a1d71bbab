WITH versions AS (SELECT DISTINCT entry_id, account_id, booked_at, amount, channel, memo FROM ledger_entries),
single AS (SELECT entry_id FROM versions GROUP BY entry_id HAVING COUNT(*) = 1),
ledger AS (SELECT v.* FROM versions v JOIN single USING (entry_id))
SELECT channel, CAST(date_trunc('month', timezone('UTC', booked_at)) AS DATE) AS month,
       COUNT(*) AS entries,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) AS BIGINT) AS credits,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS debits,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) + COALESCE(SUM(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS net
FROM ledger GROUP BY 1, 2
