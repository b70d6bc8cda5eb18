"""Readers and writers for listing JSON, census CSV, keyed lines, point lines and run tables."""
