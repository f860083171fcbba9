"""Structured Streaming jobs over the feed of new sales and the feed of register changes."""
