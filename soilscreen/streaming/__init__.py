"""Structured Streaming jobs: continuous screening and upload ingest."""
