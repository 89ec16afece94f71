"""Incremental loading: batch-by-batch merges and Structured Streaming jobs."""
