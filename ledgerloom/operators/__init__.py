"""DataFrame-to-DataFrame steps: catalog rules, file checks, ledger balances, analytics."""
