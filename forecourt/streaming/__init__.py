"""Structured Streaming jobs that incrementally update tables as listings arrive."""
