"""Batch and streaming analytics for published articles, their votes and their access logs."""

__version__ = "0.1.0"
