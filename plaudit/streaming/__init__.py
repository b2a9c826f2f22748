"""Structured Streaming jobs over the live comment feed and the score log."""
