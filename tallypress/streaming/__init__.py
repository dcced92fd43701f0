"""Structured Streaming queries that incrementally update tables as log files arrive."""
