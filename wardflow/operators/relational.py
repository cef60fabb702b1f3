"""Relational building blocks the jobs share.

Each is a thin, named composition of DataFrame operations whose SQL
semantics are easy to get wrong by hand: null-aware ``NOT IN``, ``IN`` as a
non-duplicating mark, left joins that keep unmatched rows, effective-dated
interval joins.  All are equi-joins (possibly with a residual condition), so
Spark can plan them as broadcast-hash or sort-merge joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_effective(
    df: DataFrame, bridge: DataFrame, key: Column, at: Column, start: Column, end: Column,
    residual: Column | None = None, bin_days: int | None = None,
) -> DataFrame:
    """Left join on ``key`` and ``start <= at <= end`` (both inclusive).

    A NULL ``end`` never matches, and *every* matching bridge row is
    returned, so overlapping intervals repeat the left row.  ``residual``
    adds a further condition on the pair.

    Without ``bin_days`` a row meets every interval of its key.  With it,
    intervals are cut into calendar bins of that many days and rows meet only
    those of their own bin: worth it where a key has thousands of intervals.
    Intervals are cut only into bins that ``df`` has rows in, so open-ended
    ones stay few rows.  The result is the same.
    """
    cond = key & (start <= at) & (at <= end)
    if residual is not None:
        cond = cond & residual
    if bin_days is None:
        return df.join(bridge, cond, "left")
    bin_of = lambda day: F.floor(F.unix_date(day) / bin_days)
    present = F.broadcast(df.select(bin_of(at).alias("_bin")).distinct())  # at most one row per stretch of the calendar
    cut = bridge.join(present, F.col("_bin").between(bin_of(start), bin_of(end)))
    return df.withColumn("_own_bin", bin_of(at)).join(cut, cond & (F.col("_own_bin") == F.col("_bin")), "left").drop("_own_bin", "_bin")


def not_in(df: DataFrame, column: str, values: DataFrame, values_column: str) -> DataFrame:
    """Rows whose ``column`` is ``NOT IN (SELECT values_column FROM values)``.

    Null-aware like SQL: a NULL ``column`` is dropped unless ``values`` is
    empty (the subquery's values are assumed non-NULL).  Plans as an anti
    join plus a scalar count subquery evaluated once.
    """
    v = values.select(F.col(values_column).alias("_not_in_value")).where(F.col("_not_in_value").isNotNull())
    kept = df.join(v, df[column] == v["_not_in_value"], "left_anti")
    empty = v.agg(F.count(F.lit(1))).scalar() == 0
    return kept.where(F.col(column).isNotNull() | empty)


def mark_in(df: DataFrame, column: str, values: DataFrame, values_column: str, name: str) -> DataFrame:
    """Adds boolean ``name``: ``column IN (SELECT values_column FROM values)``.

    The values are deduplicated first, so the mark never repeats a row; a
    NULL ``column`` is marked false.
    """
    v = values.select(F.col(values_column).alias("_mark_value")).where(F.col("_mark_value").isNotNull()).distinct()
    v = v.withColumn("_mark_hit", F.lit(True))
    out = df.join(v, df[column] == v["_mark_value"], "left")
    return out.withColumn(name, F.coalesce(F.col("_mark_hit"), F.lit(False))).drop("_mark_value", "_mark_hit")


def stack(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` bound by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def stack_distinct(*dfs: DataFrame) -> DataFrame:
    """``UNION``: union by name without duplicate rows (inside each input too)."""
    return stack(*dfs).distinct()


def flag(condition: Column) -> Column:
    """1 when ``condition`` holds, else 0 (unknown gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def zero_or_missing(c: Column) -> Column:
    """``c`` is NULL or 0."""
    return F.coalesce(c, F.lit(0)) == 0


def us_date(c: Column) -> Column:
    """Month/day/year text (``1/1/2023``) as a date; unparsable text gives NULL."""
    return F.try_to_date(c, "M/d/yyyy")
