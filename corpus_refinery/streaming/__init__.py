"""Structured Streaming jobs over arriving bronze rows and shard files."""
