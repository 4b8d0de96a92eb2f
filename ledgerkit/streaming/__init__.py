"""Structured Streaming jobs over arriving purchases, customer extracts, points and landing lines."""
