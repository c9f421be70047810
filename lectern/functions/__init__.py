"""Scalar helpers: column expressions and the small per-row Python helpers."""
