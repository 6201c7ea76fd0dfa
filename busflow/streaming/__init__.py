"""Structured Streaming jobs: keyed latest-row state, incremental enrichment and
continuous ingest of captured responses."""
