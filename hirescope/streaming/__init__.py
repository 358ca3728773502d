"""Structured Streaming jobs: the warehouse refresh and running counters."""
