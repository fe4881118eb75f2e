"""Reusable DataFrame operators: lookups, first-row selection, top-N,
set operations, integrity checks and incremental merges."""
