"""Incremental versions of the dedup, paid-ledger and supply-log jobs."""
