"""Structured Streaming jobs over arriving pixel rows."""
