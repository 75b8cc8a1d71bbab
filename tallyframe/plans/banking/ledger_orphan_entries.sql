SELECT e.entry_id, e.account_id, e.booked_at, e.amount, e.channel, e.memo
FROM ledger_entries e
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = e.account_id)
