"""Hard negatives for anchors: close vectors of another label, though clearly less close than a positive.

Every vector is cut into segments, of which only the mean and the deviation (the
length of what is left without the mean) are kept.  Over a segment of L components the
product of two vectors is L times the product of their means, give or take the product
of their deviations.  The sums over all segments bound a score from both sides.  Few long
segments rule out candidates first, more and shorter ones look again at what is left, and
only candidates that may still enter an anchor's result are scored exactly.

Anchors and candidates are dealt into blocks of bounded size, and each pair of blocks
is one group that a task works on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow import runtime

#: Components of all vectors in a block.
BLOCK_VALUES = 1 << 21
#: Candidates that are looked at together.
STRIDE = 2048
#: Numbers of segments, from coarse to fine.
LEVELS = (8, 32)


def summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean (times the root of the length) and deviation of every segment of every row.

    For two rows, the product of the first parts plus and minus that of the second parts
    bounds their inner product.
    """
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))[:-1]
    lengths = np.diff(np.append(edges, vectors.shape[1]))
    means = np.add.reduceat(vectors, edges, axis=1) / np.sqrt(lengths)
    squares = np.add.reduceat(vectors * vectors, edges, axis=1)
    return means, np.sqrt(np.maximum(squares - means * means, 0))


def _products(a: np.ndarray, b: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Inner products of rows of ``a`` and ``b`` at least where ``wanted``."""
    if wanted.mean() > 1 / 16:
        return a @ b.T
    out, (i, j) = np.zeros(wanted.shape), np.nonzero(wanted)
    out[i, j] = np.einsum("ij,ij->i", a[i], b[j])
    return out


@dataclass
class Asked:
    """Anchors of a block; each row of ``low`` and ``high`` holds an anchor's score ranges, NaN where it has fewer."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def best_in_ranges(
    asked: Asked, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int, same_label: bool,
    levels: tuple[int, ...] = LEVELS,
) -> tuple[list[tuple[int, int, int, int]], int]:
    """The ``k`` best candidates of the same or of another label, for every anchor and each of its score ranges.

    Returns rows ``(anchor's place, range, id, score)`` and the number of exact scores that
    could not be ruled out.
    """
    size = max(asked.vectors.shape[1], 1)
    of_asked = [summary(asked.vectors, s) for s in levels if s < size]
    length = np.linalg.norm(asked.vectors, axis=1)
    worst = np.where(np.isnan(asked.low), np.inf, asked.low)  # a candidate must reach this to enter a range
    found: dict[tuple[int, int], list[tuple[float, int]]] = {}
    scored = 0
    for at in range(0, len(ids), STRIDE):
        part, own, label = vectors[at : at + STRIDE], ids[at : at + STRIDE], labels[at : at + STRIDE]
        slack = 1e-9 * (1 + length[:, None] * np.linalg.norm(part, axis=1))  # of rounded bounds
        open_ = (asked.labels[:, None] == label) == same_label
        open_ &= asked.ids[:, None] != own
        least, most = worst.min(axis=1)[:, None], np.nanmax(asked.high, axis=1)[:, None]
        for mean, spread in of_asked:
            means, spreads = summary(part, mean.shape[1])
            middle, reach = _products(mean, means, open_), _products(spread, spreads, open_) + slack
            open_ &= (middle + reach >= least) & (middle - reach <= most)
        scored += int(open_.sum())
        scores = _products(asked.vectors, part, open_)
        open_ &= (scores >= least) & (scores <= most)
        for i in np.flatnonzero(open_.any(axis=1)).tolist():
            places = np.flatnonzero(open_[i])
            for r in np.flatnonzero(worst[i] < np.inf).tolist():
                fit = places[(scores[i, places] >= worst[i, r]) & (scores[i, places] <= asked.high[i, r])]
                if len(fit):
                    top = fit[np.lexsort((own[fit], -scores[i, fit]))[:k]]
                    best = found.get((i, r), []) + list(zip((-scores[i, top]).tolist(), own[top].tolist(), strict=True))
                    found[i, r] = sorted(best)[:k]
                    if len(found[i, r]) == k:
                        worst[i, r] = -found[i, r][-1][0]
    return [(i, r, j, int(-score)) for (i, r), best in found.items() for score, j in best], scored


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with zeros."""
    column = column.combine_chunks()
    out = np.zeros((len(column), size))
    lengths = np.diff(column.offsets.to_numpy())
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool, block_values: int) -> DataFrame:
    """The ``k`` best vectors in every score range of every anchor.

    ``anchors`` have ``vec_id``, ``label``, ``vector`` and ``ranges``, an array of
    ``tag``, ``low`` and ``high``.  Returns ``anchor_id``, ``tag``, ``rank``, ``vec_id``, ``score``.
    """
    # anchors only meet candidates of their label if it must be the same
    pool = F.col("label") if same_label else F.lit(0).cast("bigint")
    blocks = lambda df, name: df.groupBy(pool.alias("pool")).agg(
        (1 + F.floor(F.sum(F.size("vector")) / block_values)).cast("int").alias(name)
    )
    sizes = blocks(vectors, "parts").join(blocks(anchors, "turns"), "pool")
    deal = lambda df, own, name, other: (
        df.withColumn("pool", pool).join(sizes, "pool")
        .withColumn(name, F.pmod(F.xxhash64("vec_id", "vector"), own).cast("int"))
        .withColumn(f"{name}_meets", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
    )
    left = deal(anchors, F.col("turns"), "turn", "parts").withColumnRenamed("turn_meets", "part")
    right = deal(vectors, F.col("parts"), "part", "turns").withColumnRenamed("part_meets", "turn")
    cell = ["pool", "turn", "part"]

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows, tags = [], []
        if len(asked) and len(held):
            ids, size = asked["vec_id"].to_numpy(), max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (asked, held))
            ranges = asked["ranges"].to_pylist()
            low = np.full((len(ids), max(map(len, ranges))), np.nan)
            high = low.copy()
            for i, listed in enumerate(ranges):
                low[i, : len(listed)] = [r["low"] for r in listed]
                high[i, : len(listed)] = [r["high"] for r in listed]
            block = Asked(ids, asked["label"].to_numpy(), _matrix(asked["vector"], size), low, high)
            rows, _ = best_in_ranges(block, held["vec_id"].to_numpy(), held["label"].to_numpy(), _matrix(held["vector"], size), k, same_label)
            tags = [ranges[i][r]["tag"] for i, r, _, _ in rows]
            rows = [(ids[i], j, score) for i, _, j, score in rows]
        columns = [pa.array([row[c] for row in rows], pa.int64()) for c in range(3)]
        return pa.table([columns[0], pa.array(tags, pa.int64()), *columns[1:]], ["anchor_id", "tag", "vec_id", "score"])

    # aliases, as both sides may come from one table
    wanted = lambda df, *more: df.select(*[F.col(c).alias(c) for c in (*cell, "vec_id", "label", "vector", *more)]).groupBy(*cell)
    found = wanted(left, "ranges").cogroup(wanted(right)).applyInArrow(
        search, "anchor_id bigint, tag bigint, vec_id bigint, score bigint"
    )
    order = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Mines negatives for pairs of an anchor and a positive.

    Both inputs have ``vec_id``, ``label`` (whole numbers) and ``vector``, an array of whole
    numbers as double; other columns are ignored.  Rows with a NULL in any of the three take no
    part, and equal rows count once.  Shorter vectors are filled up with zeros.  Scores are inner
    products, exact below 2**53; higher ones come first, ties go to smaller ids.

    An anchor's positives are the first ``positives`` other vectors of its label.  For each, the
    first ``negatives`` vectors of other labels are returned whose score is from ``low`` to
    ``high`` percent of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``.  No rows if there are none.
    """
    columns = ["vec_id", "label", "vector"]
    ready = lambda df: df.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "vector").na.drop(subset=columns).distinct()
    vectors, anchors = ready(vectors), ready(anchors)
    anywhere = F.array(F.struct(F.lit(0).cast("bigint").alias("tag"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    closest = _search(anchors.withColumn("ranges", anywhere), vectors, positives, True, block_values)
    closest = runtime.cut_lineage(
        closest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    )
    # whole scores s with low * positive <= 100 * s <= high * positive
    ranges = closest.groupBy("anchor_id").agg(
        F.collect_list(F.struct(
            F.col("positive_id").alias("tag"),
            F.ceil(F.expr(f"CAST({low} * positive_score AS DECIMAL(20, 0)) / 100")).cast("double").alias("low"),
            F.floor(F.expr(f"CAST({high} * positive_score AS DECIMAL(20, 0)) / 100")).cast("double").alias("high"),
        )).alias("ranges")
    )
    ranged = anchors.join(ranges, anchors["vec_id"] == ranges["anchor_id"]).select(*columns, "ranges")
    found = _search(ranged, vectors, negatives, False, block_values).select(
        "anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return found.join(closest, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
