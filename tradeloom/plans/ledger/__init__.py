"""Weekly ledger of key-account purchases, made through distributors or directly from the manufacturer."""
