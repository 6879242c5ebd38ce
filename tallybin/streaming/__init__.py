"""Tables maintained from a stream of ledger postings or by date-based incremental loads."""
