"""Structured Streaming jobs: delivery ingest with quarantine and upsert,
running per-movie and global aggregates, and delivery scoring."""
