"""Structured Streaming jobs over the post feed and the monitoring files."""
