"""Structured Streaming jobs over landed CSV files."""
