"""Structured Streaming jobs that update tables incrementally as ledger files arrive."""
