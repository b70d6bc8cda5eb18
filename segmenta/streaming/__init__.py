"""Structured Streaming jobs over point lines: ingest, running cluster counts, online centres."""
