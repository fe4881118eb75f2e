"""Raw and typed staging of sale exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.functions.parse import parse_decimal, parse_integer
from kibble.schema import BLANK_AS_NULL, DECIMAL_COLUMNS, INT_COLUMNS, LONG_COLUMNS, RAW_COLUMNS


def typed_column(name: str):
    """Expression that types one raw column as staging requires."""
    if name in LONG_COLUMNS:
        return parse_integer(name, "bigint")
    if name in INT_COLUMNS:
        return parse_integer(name, "int")
    if name in DECIMAL_COLUMNS:
        return parse_decimal(name, DECIMAL_COLUMNS[name])
    if name in BLANK_AS_NULL:
        return F.nullif(F.col(name), F.lit(""))
    return F.col(name)


def is_typed(name: str) -> bool:
    """Whether staging parses the column into a number."""
    return name in LONG_COLUMNS or name in INT_COLUMNS or name in DECIMAL_COLUMNS


def stage_typed(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the 50 raw columns in one projection.

    Ids, counts and money become numbers (NULL when not a plain number of the
    type), '' becomes NULL in the state and postal-code columns, and every
    other text column, dates included, passes through unchanged.  Columns in
    ``keep`` (such as a row id or file id) are carried along in front.
    """
    return raw.select(*keep, *[typed_column(c).alias(c) for c in RAW_COLUMNS])


def stage_raw(raw: DataFrame, target: str) -> None:
    """Land the 50 raw text columns unchanged as Parquet, replacing the previous copy."""
    raw.select(*RAW_COLUMNS).write.mode("overwrite").parquet(target)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Parse text columns into ``int``, ``bigint`` or ``decimal(p,s)``; junk becomes NULL."""
    from kibble.functions.parse import parse_decimal, parse_integer

    exprs = {
        c: parse_decimal(c, t) if t.startswith("decimal") else parse_integer(c, t)
        for c, t in types.items()
    }
    return df.withColumns(exprs)


def parse_dates(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Parse month/day/four-digit-year text columns into dates; invalid text becomes NULL."""
    from kibble.functions.parse import parse_us_date

    return df.withColumns({c: parse_us_date(c) for c in columns})
