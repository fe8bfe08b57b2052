"""Structured Streaming jobs: incremental feed ingest and continuous detection."""
