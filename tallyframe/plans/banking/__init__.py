"""Bank ledger audits, balances, statements and the idempotent booked ledger."""
