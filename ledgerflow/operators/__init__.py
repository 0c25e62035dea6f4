"""DataFrame operators over the log, the offset store and the range ledger."""
