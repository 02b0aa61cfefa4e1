"""Readers for the ledger tables, the column catalog and the landing area."""
