"""Structured Streaming jobs over arriving usage rows."""
