"""Structured Streaming jobs: continuous ingest and the two readers over a live log."""
