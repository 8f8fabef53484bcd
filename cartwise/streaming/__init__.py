"""Structured Streaming jobs over arriving purchase lines and profile changes."""
