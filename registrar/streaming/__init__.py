"""Continuous ingest of landing page and feed files with Structured Streaming."""
