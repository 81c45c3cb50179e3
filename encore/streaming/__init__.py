"""Structured Streaming jobs over log files that keep arriving in a folder."""
