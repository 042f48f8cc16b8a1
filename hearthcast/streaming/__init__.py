"""Structured Streaming jobs that incrementally update stored tables as edits and files arrive."""
