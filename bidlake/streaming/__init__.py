"""Structured Streaming jobs over raw log files landing in a folder."""
