"""Reports, statistics and lookups over the stored ledger."""
