"""Structured Streaming jobs over the raw sources arriving as files."""
