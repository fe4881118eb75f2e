"""Text helpers that reports and loaders share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def blank_to_null(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Turn exactly '' into NULL in the given columns, without trimming."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, NULL parts skipped ('' for none)."""
    return F.concat_ws(" ", first, last)


def fill_unknown(c: Column | str) -> Column:
    """A place name, or 'Unknown' when it is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(UNKNOWN))
