"""DataFrame operators: validation, checks, reconciliation, catalogue, ledger."""
