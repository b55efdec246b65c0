"""Structured Streaming jobs: ingest, running audits, scoring and record merging."""
