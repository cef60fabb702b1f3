"""Exact search for the vectors with the highest inner products, in M-trees.

One more component gives all candidate vectors the same length, so that the
highest inner product is the smallest distance, which triangle inequalities bound.
Candidates are spread over trees of bounded size.  A tree's nodes are pages: a
centre with the radius that covers everything below, and the distance of every
entry to it.  Many queries go down a tree together, each to the page with the nearest
centre first, and then only to pages that can hold anything better.  Stored distances
rule out entries before their own distance is computed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components of all vectors in a tree, and of all queries that a task asks it.
TREE_VALUES = 1 << 22
QUERY_VALUES = 1 << 20
#: Smaller trees occupy more tasks, but each is sent all queries, so there are only so many.
TREE_ROWS = 8192
SMALL_TREES = 64
#: Queries that go down a tree together.
TOGETHER = 1024
PAGE = 1024
FANOUT = 16


@dataclass
class Page:
    """A node: entries are vectors, nearest to the page's centre first, or further pages with a centre and a radius each."""

    apart: np.ndarray  # distance of every entry to this page's centre
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None
    pages: list[Page] | None = None
    centres: np.ndarray | None = None
    radius: np.ndarray | None = None


class Tree:
    """An M-tree over vectors of equal length; ids and scores are exact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        square = np.einsum("ij,ij->i", vectors, vectors)
        self.ids, self.longest = ids, float(square.max())
        rest = np.sqrt(self.longest - square)
        self.points = np.column_stack([vectors, rest])
        self.centre = self.points[0]
        self.root = self._page(np.arange(len(ids)), self.centre)
        del self.ids, self.points  # the pages hold them

    def _page(self, rows: np.ndarray, centre: np.ndarray) -> Page:
        apart = np.linalg.norm(self.points[rows] - centre, axis=1)
        if len(rows) <= PAGE:
            order = np.argsort(apart)
            return Page(apart[order], ids=self.ids[rows[order]], vectors=self.points[rows[order], :-1])
        near = np.argsort(apart, kind="stable")
        centres = self.points[rows[near[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]]]
        square = np.einsum("ij,ij->i", centres, centres)
        nearest = np.argmin(square - 2 * self.points[rows] @ centres.T, axis=1)
        if np.bincount(nearest).max() > 0.9 * len(rows):  # copies, or nearly so: any parts will do
            nearest = np.arange(len(rows)) * FANOUT // len(rows)
        used = np.unique(nearest)
        parts = [rows[nearest == i] for i in used]
        radius = np.array([np.linalg.norm(self.points[p] - centres[i], axis=1).max() for p, i in zip(parts, used, strict=True)])
        pages = [self._page(p, centres[i]) for p, i in zip(parts, used, strict=True)]
        return Page(np.linalg.norm(centres[used] - centre, axis=1), pages=pages, centres=centres[used], radius=radius)

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best for every query but those of its own id, ties to smaller ids.

        Where there are fewer, the score is minus infinity.
        """
        points, square = np.column_stack([queries, np.zeros(len(queries))]), np.einsum("ij,ij->i", queries, queries)
        slack = 1e-6 * (1 + np.sqrt(square) + np.sqrt(self.longest))  # of rounded distances
        best, best_ids = np.full((len(own), k), -np.inf), np.zeros((len(own), k), np.int64)

        def reach(rows: np.ndarray) -> np.ndarray:
            """How far off anything may be that still enters a query's result."""
            return np.sqrt(np.maximum(square[rows] + self.longest - 2 * best[rows, -1], 0)) + slack[rows]

        def visit(page: Page, rows: np.ndarray, to_centre: np.ndarray) -> None:
            limit = reach(rows)
            if page.ids is not None:
                low, high = np.searchsorted(page.apart, ((to_centre - limit).min(), (to_centre + limit).max()))
                add(rows, page.ids[low:high], queries[rows] @ page.vectors[low:high].T)
                return
            open_ = np.flatnonzero((np.abs(to_centre[:, None] - page.apart) - page.radius <= limit[:, None]).any(axis=0))
            if not len(open_):
                return
            to = np.column_stack([np.linalg.norm(points[rows] - page.centres[i], axis=1) for i in open_])
            nearest = np.argmin(to, axis=1)
            for first in (True, False):  # what is found in the nearest page rules out others
                for at, i in enumerate(open_):
                    go = np.flatnonzero(((nearest == at) == first) & (to[:, at] - page.radius[i] <= reach(rows)))
                    if len(go):
                        visit(page.pages[i], rows[go], to[go, at])

        def add(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
            for i in np.flatnonzero(np.isin(own[rows], ids)):
                scores[i, ids == own[rows[i]]] = -np.inf
            worst, last = best[rows, -1], best_ids[rows, -1]
            new = np.flatnonzero(worst == -np.inf)
            if len(new) and len(ids) > k:
                worst[new] = np.partition(scores[new], -k, axis=1)[:, -k]
            row, column = np.nonzero(scores >= worst[:, None])
            better = (scores[row, column] > best[rows[row], -1]) | (ids[column] < last[row])  # ties may have smaller ids
            row, column = row[better], column[better]
            old = np.unique(row)
            score = np.concatenate([scores[row, column], best[rows[old]].ravel()])
            id_ = np.concatenate([ids[column], best_ids[rows[old]].ravel()])
            row = np.concatenate([row, np.repeat(old, k)])
            order = np.lexsort((id_, -score, row))
            row = row[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            top = rank < k
            best[rows[row[top]], rank[top]], best_ids[rows[row[top]], rank[top]] = score[order[top]], id_[order[top]]

        visit(self.root, np.arange(len(own)), np.linalg.norm(points - self.centre, axis=1))
        return best, best_ids


def _array(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Rows of a list column as a matrix, shorter ones filled up with zeros."""
    column = column.combine_chunks()
    out = np.zeros((len(column), size))
    lengths = np.diff(column.offsets.to_numpy())
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def whole_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; NULL if the vector or any component is NULL or not finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(vector, bad), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers as
    double; rows with a NULL in either take no part, and other columns are
    ignored.  Candidates with the query's own ``vec_id`` are left out, repeated
    candidates count each, and of queries with the same id one is answered.
    Shorter vectors are filled up with zeros.  Scores are exact below 2**53.

    Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties go to
    smaller ids.  No rows if there are no queries or no other candidates.
    """
    vectors = vectors.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    queries = queries.select("vec_id", "vector").where("vec_id is not null and vector is not null").dropDuplicates(["vec_id"])
    n, size = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    asked, wide = queries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    size = max(size or 0, wide or 0)
    trees = 1 + max(n * size // TREE_VALUES, min(n // TREE_ROWS, SMALL_TREES - 1))
    blocks = 1 + asked * size // QUERY_VALUES

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        out = [np.zeros((3, 0), np.int64)]
        if len(held) and len(asked):
            tree = Tree(held["vec_id"].to_numpy(), _array(held["vector"], size))
            own, rows = asked["vec_id"].to_numpy(), _array(asked["vector"], size)
            for at in range(0, len(own), TOGETHER):
                part = own[at : at + TOGETHER]
                scores, ids = tree.search(part, rows[at : at + TOGETHER], k)
                there = scores > -np.inf
                out.append(np.array([np.repeat(part, there.sum(axis=1)), ids[there], scores[there].astype(np.int64)]))
        return pa.table(list(np.concatenate(out, axis=1)), ["query_id", "vec_id", "score"])

    # each tree meets each block of queries in a task of its own; only rows travel, and none through a broadcast
    tree, block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(trees)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<bigint>"))
    cells = lambda df, tree, block: df.select(
        tree.alias("tree"), block.alias("block"), F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector")
    ).groupBy("tree", "block")
    found = cells(vectors, tree, every(blocks)).cogroup(cells(queries, every(trees), block)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
