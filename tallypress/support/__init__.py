"""Helpers that every job shares: sessions, shared storage, and ways to split hot keys."""
