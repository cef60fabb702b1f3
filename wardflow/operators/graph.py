"""Graph operators over edge DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow import runtime


def _towards_smallest(pairs: DataFrame, keep_smaller: bool) -> DataFrame:
    """Links the chosen neighbours of every node to the smallest of its neighbourhood.

    ``pairs`` holds ``a``, ``b`` with ``b`` a neighbour of ``a``.
    """
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = pairs.join(smallest, "a")
    if keep_smaller:  # and the node itself
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node points at one node at most, and none at a node that points on."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    moving = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where(
        (F.col("out") > 1) | ((F.col("out") > 0) & (F.col("into") > 0))
    )
    return moving.agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Labels every node of an undirected graph with the smallest node reachable from it.

    Alternates two steps until every node points at its component's smallest
    node: each node links its larger neighbours, then itself and its smaller
    neighbours, to the smallest node it knows.  Both shorten paths, so a long
    chain needs few rounds, and edges that already have this form need none.
    Each round's edges are checkpointed into the shared checkpoint folder; the
    driver reads only one count of them.  Rows with a NULL end or equal ends say nothing
    about other nodes, but a node with only such rows still gets its own label.

    Returns ``node``, ``component_id``.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    links = ends.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    links = runtime.cut_lineage(links.distinct())
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    while not _settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        spread = _towards_smallest(both, keep_smaller=False)
        links = runtime.cut_lineage(_towards_smallest(spread, keep_smaller=True))
    return nodes.join(links, nodes["node"] == links["a"], "left").select(
        "node", F.coalesce("b", "node").alias("component_id")
    )
