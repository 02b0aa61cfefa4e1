"""Structured Streaming jobs: continuous ingest of landing files and live ledger totals."""
