"""Scans, ingestion and sinks."""
