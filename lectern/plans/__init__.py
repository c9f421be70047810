"""Composed jobs: ingest, curate and index, answer, and their variants."""
