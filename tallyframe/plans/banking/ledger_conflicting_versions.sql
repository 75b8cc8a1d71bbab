WITH versions AS (
  SELECT entry_id, account_id, booked_at, amount, channel, memo, COUNT(*) AS copies
  FROM ledger_entries
  GROUP BY entry_id, account_id, booked_at, amount, channel, memo
),
conflicting AS (SELECT entry_id FROM versions GROUP BY entry_id HAVING COUNT(*) > 1)
SELECT v.* FROM versions v JOIN conflicting USING (entry_id)
