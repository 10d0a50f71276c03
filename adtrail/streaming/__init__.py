"""Structured Streaming jobs over landed card files."""
