"""Structured Streaming jobs: continuous bronze ingest, silver and hourly means."""
