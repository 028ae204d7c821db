"""Batch jobs that rebuild, correct, compact and inspect stored tables."""
