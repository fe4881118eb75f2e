"""Relational building blocks shared by the loaders and the reports.

Each function maps DataFrames to a DataFrame and leaves the physical plan to
Catalyst: filters and projections reach the scan, aggregations run partial
before the shuffle, and a top-N becomes ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def project_columns(df: DataFrame, mapping: dict[str, str | Column | None], types: dict[str, str] | None = None) -> DataFrame:
    """Select and rename columns; ``None`` pads a typed NULL column."""
    types = types or {}
    out = []
    for name, source in mapping.items():
        if source is None:
            out.append(F.lit(None).cast(types.get(name, "string")).alias(name))
        else:
            out.append((F.col(source) if isinstance(source, str) else source).alias(name))
    return df.select(*out)


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is non-NULL."""
    return df.dropna(how="any", subset=list(columns))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of the columns, rows with a NULL part left out."""
    return df.select(*columns).dropna(how="any").distinct()


def union_columns(df: DataFrame, columns: Sequence[str], name: str, keep: Sequence[str] = ()) -> DataFrame:
    """The set of non-NULL values found in any of the columns, in one scan; one set for each value of ``keep``."""
    return (
        df.select(*keep, F.explode(F.array(*columns)).alias(name))
        .where(F.col(name).isNotNull())
        .distinct()
    )


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set union by column name; NULLs compare equal."""
    return a.unionByName(b).distinct()


def ascending_nulls_last(columns: Sequence[str | Column]) -> list[Column]:
    return [c.asc_nulls_last() for c in _cols(columns)]


def first_row_per_key(df: DataFrame, key: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep, for every key, the row that sorts first by ``order``.

    NULL key parts form their own group (NULL equals NULL).  Spark plans this
    as a partial ``WindowGroupLimit`` before the shuffle, so each map task
    sends at most one row per key and a hot key costs no more than a cold one.
    """
    w = Window.partitionBy(*_cols(key)).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _join_condition(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], null_safe: Sequence[str] = ()) -> Column:
    cond = None
    for lcol, rcol in on:
        term = left[lcol].eqNullSafe(right[rcol]) if lcol in null_safe else left[lcol] == right[rcol]
        cond = term if cond is None else cond & term
    return cond


def lookup_required(df: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]], id_name: str) -> DataFrame:
    """Attach ``dim.id`` as ``id_name`` by natural key; unmatched rows drop."""
    d = dim.select(F.col("id").alias(id_name), *[F.col(r).alias(f"_k_{r}") for _, r in on])
    cond = [df[lcol] == d[f"_k_{r}"] for lcol, r in on]
    return df.join(d, cond, "inner").drop(*[f"_k_{r}" for _, r in on])


def lookup_optional(df: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]], id_name: str, null_safe: Sequence[str] = (), dim_filter: Column | None = None) -> DataFrame:
    """Attach ``dim.id`` as ``id_name``; unmatched rows keep a NULL id.

    ``null_safe`` names the left columns whose NULL matches a NULL key part;
    ``dim_filter`` restricts the dimension first (a lookup into part of it).
    The condition stays an equi-join, so Spark still hashes or sorts on it.
    """
    if dim_filter is not None:
        dim = dim.where(dim_filter)
    d = dim.select(F.col("id").alias(id_name), *[F.col(r).alias(f"_k_{r}") for _, r in on])
    cond = None
    for lcol, r in on:
        term = df[lcol].eqNullSafe(d[f"_k_{r}"]) if lcol in null_safe else df[lcol] == d[f"_k_{r}"]
        cond = term if cond is None else cond & term
    return df.join(d, cond, "left").drop(*[f"_k_{r}" for _, r in on])


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Exactly the first ``n`` rows by ``order``; the order must break all ties."""
    return df.orderBy(*order).limit(n)


def extreme_rows(df: DataFrame, highest: Sequence[Column], lowest: Sequence[Column]) -> DataFrame:
    """The first row by ``highest`` and the first by ``lowest``, merged when equal."""
    return union_distinct(df.orderBy(*highest).limit(1), df.orderBy(*lowest).limit(1))


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Full sort on several keys in mixed directions."""
    return df.orderBy(*order)


def correlation(df: DataFrame, x: str, y: str, name: str) -> DataFrame:
    """One-row Pearson correlation of ``x`` and ``y``; NULL when undefined.

    Rows where either value is NULL are ignored.  Fewer than two rows or a
    zero variance give NULL rather than a division error; equal values are
    recognised as such, because rounding can leave them a tiny variance.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    varies = [F.min(F.when(both, F.col(c))) < F.max(F.when(both, F.col(c))) for c in (x, y)]
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    value = F.try_divide(sxy, F.sqrt(sxx * syy))
    return df.agg(F.when(varies[0] & varies[1] & ~F.isnan(value), value).cast("double").alias(name))


def previous_value(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add the value of the preceding row in ``order``; NULL on the first row.

    The window has no partition, so it runs in one task: use it on
    aggregated rows (one per month, say), never on raw facts.
    """
    return df.withColumn(name, F.lag(value).over(Window.orderBy(*order)))


def previous_value_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Like ``previous_value`` within each group; the groups spread over tasks."""
    return df.withColumn(name, F.lag(value).over(Window.partitionBy(*group).orderBy(*order)))


def with_period(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Add sales_year, sales_month and the ordinal period ``year * 100 + month``."""
    year = F.year(date_col).cast("int")
    month = F.month(date_col).cast("int")
    return df.withColumns({"sales_year": year, "sales_month": month, "sales_period": year * 100 + month})


def summarize(df: DataFrame, keys: Sequence[str | Column], measures: dict[str, Column]) -> DataFrame:
    """Grouped aggregates (``sum``, ``avg``, ``max``, ``count`` ...) named by ``measures``.

    Spark splits every decomposable aggregate into a partial step before the
    shuffle and a final step after it.
    """
    return df.groupBy(*_cols(keys)).agg(*[m.alias(n) for n, m in measures.items()])


def join_dimension_roles(df: DataFrame, dim: DataFrame, roles: dict[str, tuple[str, dict[str, str]]]) -> DataFrame:
    """Join one dimension several times under different names.

    ``roles`` maps a foreign-key column of ``df`` to the dimension columns to
    bring along, renamed: ``{"store_country_id": ("id", {"name": "store_country"})}``.
    Each role is a left join on the dimension's id.
    """
    for fk, (dim_key, columns) in roles.items():
        side = dim.select(F.col(dim_key).alias(f"_{fk}_key"), *[F.col(c).alias(a) for c, a in columns.items()])
        df = df.join(side, df[fk] == side[f"_{fk}_key"], "left").drop(f"_{fk}_key")
    return df
