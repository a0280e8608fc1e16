"""Structured Streaming versions of the feed and cell-store jobs."""
