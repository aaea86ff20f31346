"""Structured Streaming jobs over reviews arriving after the load."""
