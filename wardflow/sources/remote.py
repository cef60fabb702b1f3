"""Reading a table of a remote relational database in parallel slices.

The remote table is split on a numeric key into slices that cover every value
exactly once: the first slice also takes NULL keys and everything below the
lower bound, the last everything above the upper bound.  Each slice becomes one
Spark task.  With a JDBC source each task runs its own ``WHERE`` on the remote
side; a landed copy is scanned once and dealt into the same slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def cut_predicates(column: str, cuts: Sequence[int]) -> list[str]:
    """SQL predicates for the ranges between ascending ``cuts``; each cut starts one."""
    if not cuts:
        return ["1 = 1"]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(cuts, cuts[1:], strict=False)]
    return [*preds, f"{column} >= {cuts[-1]}"]


def slice_predicates(column: str, lower: int | None, upper: int | None, slices: int) -> list[str]:
    """SQL predicates splitting ``column`` into ``slices`` disjoint, covering ranges of equal width."""
    if lower is None or upper is None or slices <= 1 or upper <= lower:
        return cut_predicates(column, [])
    stride = -(-(upper - lower + 1) // slices)
    return cut_predicates(column, [lower + i * stride for i in range(1, slices) if lower + i * stride <= upper])


def balanced_cuts(keys: DataFrame, column: str, slices: int) -> list[int]:
    """Key values that cut a table into up to ``slices`` ranges of about equal row counts, from one quantile sketch.

    Only rows of one key value cannot be told apart.
    """
    shares = [i / slices for i in range(1, slices)]
    if not shares:
        return []
    found = keys.agg(F.percentile_approx(column, shares, 100 * slices).alias("cuts"), F.min(column).alias("least")).first()
    return sorted({int(c) for c in found["cuts"] or [] if c > found["least"]})


def read_remote(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    slices: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Reads a remote table over JDBC in up to ``slices`` parallel slices of about equal row counts.

    The remote database gives the bounds of ``column``.  The column alone is then read in
    ranges of equal width to find where to cut, so gaps and dense stretches of the
    key do not make slices uneven.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds", properties=props
    ).first()
    lo, hi = (None, None) if bounds is None else (bounds[0], bounds[1])
    even = slice_predicates(column, None if lo is None else int(lo), None if hi is None else int(hi), slices)
    keys = spark.read.jdbc(url, table, predicates=even, properties=props).select(column)
    return spark.read.jdbc(url, table, predicates=cut_predicates(column, balanced_cuts(keys, column, slices)), properties=props)


def read_sliced(source: DataFrame, column: str, slices: int) -> DataFrame:
    """The same slices of a landed copy, each one partition, from one scan besides that of the key."""
    cuts = balanced_cuts(source, column, slices)
    place = F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda cut: cut <= F.col(column)))
    return source.repartitionById(len(cuts) + 1, F.greatest(place, F.lit(0)))
