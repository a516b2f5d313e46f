"""SQL views over the cleaned ledger, and the standard reports that query them."""
