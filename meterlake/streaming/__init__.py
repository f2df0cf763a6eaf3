"""Structured Streaming jobs over the reading and keyed message topics."""
