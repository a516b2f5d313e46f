"""Models trained on and applied to the ledger with Spark."""
