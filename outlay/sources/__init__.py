"""Data sources and sinks: the ledger schema, its readers and the result store."""
