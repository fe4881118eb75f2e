"""Exact money arithmetic for reports.

Money stays decimal from parsing to output.  Sums are exact; a mean is the
exact quotient rounded half up to 6 places and then half to even to 2, the
two-step rounding of an SQL ``avg`` over decimal(14,2) followed by banker's
rounding.  Means are computed from a sum and a count so that they can be
pre-aggregated at a finer grain and combined later.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of a money column as decimal(18,2)."""
    return F.sum(c).cast(MONEY)


def money_mean(total: Column, count: Column) -> Column:
    """Mean from a decimal sum and a row count, rounded as reports require.

    ``decimal(38,2) / decimal(20,0)`` has result scale 6 under Spark's
    decimal rules, so the quotient is rounded half up exactly once, at the
    sixth place; ``bround`` then rounds half to even to cents.  NULL when the
    count is 0.
    """
    quotient = total.cast("decimal(38,2)") / F.when(count > 0, count).cast("decimal(20,0)")
    return F.bround(quotient, 2).cast(MONEY)


def growth_pct(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100, half to even at 2 places, as double.

    NULL when previous is NULL or 0.  Computed in decimals so that the
    rounding is decided on the exact value and not on a binary fraction.
    """
    # decimal(24,2) / decimal(18,2) keeps 14 places before bround, far more
    # than a quotient of two cent amounts needs to decide the second place.
    change = ((current - previous) * F.lit(100)).cast("decimal(24,2)")
    ratio = change / F.when(previous != 0, previous).cast("decimal(18,2)")
    return F.bround(ratio, 2).cast("double")


def round_money(c: Column) -> Column:
    """Round half to even to cents, as decimal(18,2)."""
    return F.bround(c, 2).cast(MONEY)


def share_pct(part: Column, whole: Column) -> Column:
    """part / whole * 100, half to even at 2 places, as double; NULL when whole is NULL or 0."""
    scaled = (part * F.lit(100)).cast("decimal(24,2)")
    ratio = scaled / F.when(whole != 0, whole).cast("decimal(18,2)")
    return F.bround(ratio, 2).cast("double")
