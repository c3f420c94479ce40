"""Streaming jobs that incrementally update tables as files and bars arrive."""
