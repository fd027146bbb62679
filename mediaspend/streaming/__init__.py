"""Incrementally merged tables and file streams with restart-safe stored tables."""
