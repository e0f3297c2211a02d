"""Structured Streaming jobs over arriving order export files."""
