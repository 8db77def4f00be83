"""Structured Streaming jobs over the order feed and the status-change feed."""
