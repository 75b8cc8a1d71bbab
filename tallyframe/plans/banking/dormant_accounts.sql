WITH recent AS (
  SELECT account_id, MAX(booked_at) AS last_booked_at
  FROM ledger_entries
  WHERE booked_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  GROUP BY account_id
)
SELECT a.account_id, a.customer_id, a.branch, r.last_booked_at
FROM accounts a LEFT JOIN recent r USING (account_id)
WHERE a.status = 'open'
  AND (r.last_booked_at IS NULL
       OR r.last_booked_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 90 DAY)
