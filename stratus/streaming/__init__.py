"""Structured Streaming jobs: the observation ingest and the collector."""
