"""Structured Streaming jobs that incrementally update tables from ratings, reviews and requests."""
