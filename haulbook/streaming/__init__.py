"""Structured Streaming jobs over the quote-log and lead streams."""
