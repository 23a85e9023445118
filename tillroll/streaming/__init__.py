"""Structured Streaming jobs that ingest files and update tables incrementally."""
