"""Structured Streaming over the change feed: dedup, running reports and the continuous sync."""
