WITH per_version AS (
  SELECT entry_id, COUNT(*) AS n
  FROM ledger_entries
  GROUP BY entry_id, account_id, booked_at, amount, channel, memo
)
SELECT entry_id, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS versions, COUNT(*) > 1 AS conflicting
FROM per_version
GROUP BY entry_id
HAVING SUM(n) > 1
