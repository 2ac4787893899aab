"""Structured Streaming jobs over arriving snapshot rows and feed files."""
