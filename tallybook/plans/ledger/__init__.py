"""Bank ledger analyses: activity, balances, statements and anomalies. Amounts are in cents."""
