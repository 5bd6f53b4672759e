"""Structured Streaming jobs over the transactions feed and the run logs."""
