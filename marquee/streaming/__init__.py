"""Structured Streaming jobs that incrementally update stored tables, exactly once per micro-batch."""
