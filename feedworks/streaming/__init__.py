"""Structured Streaming jobs: the same logic as the batch jobs, run incrementally."""
