"""Incremental jobs on Structured Streaming: progress lives in checkpoints, results in tables."""
