WITH versions AS (SELECT DISTINCT entry_id, account_id, booked_at, amount, channel, memo FROM ledger_entries),
single AS (SELECT entry_id FROM versions GROUP BY entry_id HAVING COUNT(*) = 1),
ledger AS (SELECT v.* FROM versions v JOIN single USING (entry_id))
,
per_account AS (
  SELECT account_id, COUNT(*) AS entries, SUM(amount) AS balance, MAX(booked_at) AS last_booked_at
  FROM ledger GROUP BY account_id
)
SELECT a.account_id, a.customer_id, a.status,
       COALESCE(p.entries, 0) AS entries,
       CAST(COALESCE(p.balance, 0) AS BIGINT) AS balance,
       p.last_booked_at
FROM accounts a LEFT JOIN per_account p USING (account_id)
