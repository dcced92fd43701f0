"""Runnable jobs. Each reads tables from a source folder, applies operators and returns the result.

Jobs that publish tables take an ``output`` folder; without one they use a new folder on the
cluster's shared scratch storage. Each ``*_sql`` module provides DuckDB reference queries for the
corresponding job module, and the tests check that both produce the same results.
"""
