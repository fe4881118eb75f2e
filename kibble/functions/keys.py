"""Stable 64-bit ids for dimension rows, derived from their natural keys.

A database would hand out ids from a sequence, which depends on insert order
and needs a round trip.  Here an id is a digest of the table name and the
natural-key text, so it is the same on every run, in every batch and under
any partitioning, and a child row can compute its parent's id from the same
text without a join.

Encoding: each part becomes ``s<byte length>:<text>`` or ``n`` for NULL, the
parts are joined with ``|`` behind the table name, and the id is the first
15 hex digits (60 bits) of the MD5 of that string.  Length prefixes keep
``('a|b', NULL)`` and ``('a', 'b')`` apart.  Collisions are caught by the
unique-key check on ``id``.

Parts are column names, or ``None`` for a part that is always NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kibble.functions.sqltext import ident, literal


def _part_sql(part: str | None) -> str:
    if part is None:
        return "CAST(NULL AS STRING)"
    return f"CAST({ident(part)} AS STRING)"


def key_sql(table: str, *parts: str | None) -> str:
    """Spark SQL text of the id of a natural key of ``table``."""
    encoded = ", ".join(
        f"coalesce(concat('s', CAST(octet_length({p}) AS STRING), ':', {p}), 'n')" for p in map(_part_sql, parts)
    )
    return f"CAST(conv(substring(md5(concat_ws('|', {literal(table)}, {encoded})), 1, 15), 16, 10) AS BIGINT)"


def natural_key_id(table: str, *parts: str | None) -> Column:
    """64-bit id of a natural key of ``table``; NULL parts are part of the key."""
    return F.expr(key_sql(table, *parts))


def natural_key_id_if(table: str, *parts: str) -> Column:
    """Like ``natural_key_id`` but NULL when any part is NULL.

    Used for references whose parent exists only for a complete key, such
    as a country id, which is NULL when the country name is NULL.
    """
    present = " AND ".join(f"{ident(p)} IS NOT NULL" for p in parts)
    return F.expr(f"CASE WHEN {present} THEN {key_sql(table, *parts)} END")


def assign_keys(df, table: str, key: list[str] | tuple[str, ...], mode: str = "hash", start: int = 0):
    """Give each row of ``df`` a 64-bit ``id``.

    ``"hash"``: the digest of the natural key ``key`` (stable everywhere).
    ``"sequence"``: unique ids from ``monotonically_increasing_id`` plus
    ``start``, for rows with no natural key such as facts; take them right
    at a scan so that a recomputed partition gets the same ids.
    """
    if mode == "hash":
        return df.withColumn("id", natural_key_id(table, *key))
    if mode == "sequence":
        return df.withColumn("id", F.monotonically_increasing_id() + F.lit(start))
    raise ValueError(f"unknown key mode {mode!r}")
