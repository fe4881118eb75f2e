"""Strict parsing of the text fields of a sale export.

Exports carry junk such as ``'3.0'`` in an integer column, ``'1,299.00'`` as
money or ``'7/4/23'`` as a date.  A value is accepted only when it is a
plain number of the target type (surrounding white space allowed) or a real
calendar day written month/day/four-digit year; anything else becomes NULL
instead of failing the job.  A regular expression states the accepted form
and ``try_cast``, which ignores white space around a value, does the
conversion, so out-of-range values are NULL too, whatever the session's ANSI
setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kibble.functions.sqltext import ident, literal

# Optional sign and ASCII digits, nothing else.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# month/day/four-digit year, padded or not.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def integer_sql(column_sql: str, spark_type: str = "bigint") -> str:
    return (
        f"CASE WHEN {column_sql} RLIKE {literal(INTEGER_PATTERN)} "
        f"THEN try_cast({column_sql} AS {spark_type}) END"
    )


def decimal_sql(column_sql: str, spark_type: str = "decimal(14,2)") -> str:
    return (
        f"CASE WHEN {column_sql} RLIKE {literal(DECIMAL_PATTERN)} "
        f"THEN try_cast({column_sql} AS {spark_type}) END"
    )


def us_date_sql(column_sql: str) -> str:
    return (
        f"CASE WHEN {column_sql} RLIKE {literal(US_DATE_PATTERN)} "
        f"THEN try_cast(concat_ws('-', right({column_sql}, 4), replace(substring_index({column_sql}, '/', 2), '/', '-')) AS DATE) END"
    )


def parse_integer(c: str, spark_type: str = "bigint") -> Column:
    """Text column ``c`` to ``int`` or ``bigint``; NULL unless a plain in-range integer."""
    return F.expr(integer_sql(ident(c), spark_type))


def parse_decimal(c: str, spark_type: str = "decimal(14,2)") -> Column:
    """Text column ``c`` to a decimal, rounding extra places half up; NULL unless plain."""
    return F.expr(decimal_sql(ident(c), spark_type))


def parse_us_date(c: str) -> Column:
    """``M/d/yyyy`` text column ``c`` to a date; NULL for anything but a real calendar day."""
    return F.expr(us_date_sql(ident(c)))
