"""Structured Streaming jobs over arriving order lines and dashboard requests."""
