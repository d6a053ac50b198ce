"""Structured Streaming jobs that update stored tables as files land, producing the same results as the batch jobs."""
