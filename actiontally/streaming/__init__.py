"""Structured Streaming jobs: the counter and its companion jobs."""
