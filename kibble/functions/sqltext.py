"""Helpers for writing Spark SQL expression text.

Large expressions (typing 50 columns, key digests) are written as SQL text
and handed to Spark in one ``F.expr`` call, which keeps the Python-side
cost of planning a query small.
"""

from __future__ import annotations


def literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted column reference."""
    return "`" + name.replace("`", "``") + "`"
