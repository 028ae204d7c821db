"""Structured Streaming jobs that keep the medallion layers and per-user tables up to date."""
