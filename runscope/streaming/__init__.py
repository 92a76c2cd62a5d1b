"""Structured Streaming jobs: exactly-once ingest, live reports, incremental sales merge."""
