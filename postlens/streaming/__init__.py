"""Structured Streaming jobs over the landing area and the serving API log."""
