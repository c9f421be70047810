"""Structured Streaming jobs: ingest landed files, keep the collection current, answer questions."""
