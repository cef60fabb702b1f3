"""Mixing the documents of several sources to target weights.

Each source's documents are laid end to end in random order, as a line of words
that repeats as often as the source may be taken.  The line is cut into blocks,
which are permuted.  A tree of hypergeometric draws splits the number of blocks
that every source's target needs exactly among the output shards.  Each shard takes
that many blocks of its own stretch of the permuted line, leaves the rest, and
shuffles the documents in them.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow import runtime
from wardflow.llm import draws

#: Parts of a source's line whose lengths are added up first, so that no task orders a whole source.
PARTS = 1024


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def share_out(sizes: list[int], weights: list[float], repeats: int) -> list[float]:
    """Shares of the total size by weight; none above ``repeats`` times its source's size.

    What a full source cannot take is shared among the others by weight.
    """
    out, full = [0.0] * len(sizes), set()
    while True:
        left = sum(sizes) - sum(repeats * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        out = [float(repeats * n) if i in full else left * w / weight for i, (n, w) in enumerate(zip(sizes, weights, strict=True))]
        over = {i for i, n in enumerate(sizes) if i not in full and out[i] > repeats * n}
        if not over:
            return out
        full |= over


def plan_mix(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), repeats: int = 3, shards: int = 8, block_words: int = 1 << 12, seed: int = 11,
    column: str = "mix",
) -> DataFrame:
    """Adds ``column`` (replaced if there) that says what the mix takes of every document.

    Sources in order of code points, NULL last, get ``weights`` in turn, and
    share the size of all documents in words; a source is taken ``repeats``
    times at most.  The column holds ``size``, ``source_size``, ``target`` (of the
    source, in words), ``taken`` (words, repeats counted) and ``draws``: one
    entry for each copy with words in the mix, with these ``words``, the ``shard`` of the
    first, whether the copy ``starts`` with it, and ``turn`` (its place in the shard's
    random order).  Documents at the edge of a block may be taken in part; a source's
    words add up to its target.  A document without words is not taken.  The same rows
    and ``seed`` give the same mix.  The driver reads one row per source.
    """
    spark, kept = docs.sparkSession, docs.drop(column)
    own = [F.col(f"`{c}`") for c in kept.columns]
    sized = kept.select(
        F.struct(*own).alias("row"), F.col("source").alias("of"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("turn"),
    ).withColumn("part", F.shiftrightunsigned("turn", 64 - int(math.log2(PARTS))).cast("int"))
    parts = runtime.cut_lineage(sized.groupBy("of", "part").agg(F.sum("size").alias("length")))
    totals = {r["of"]: r["length"] for r in parts.groupBy("of").agg(F.sum("length").alias("length")).collect()}

    names = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = share_out([totals[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], repeats)
    blocks = [-(-round(t) // block_words) for t in targets]
    rng = np.random.default_rng(seed)
    quotas = draws.split_table(rng, blocks, draws.even_parts(sum(blocks), shards))
    recipe = []
    for name, target, n, quota in zip(names, targets, blocks, quotas, strict=True):
        line = repeats * totals[name]
        whole = max(1, line // block_words)  # a shorter block at the end keeps its place
        step = int(rng.integers(1, whole + 1))  # with no common divisor, its multiples visit every block once
        while math.gcd(step, whole) > 1:
            step += 1
        spare = -(-line // block_words) - n
        ends = np.cumsum(quota) + [i * spare // shards for i in range(shards)]
        recipe.append({
            "name": name, "source_size": totals[name], "target": target, "whole": whole, "step": step, "first": int(rng.integers(whole)),
            "stretches": [{"from": int(e - q), "to": int(e)} for e, q in zip(ends, quota, strict=True)],
            "last": max((int(e) - 1 for e, q in zip(ends, quota, strict=True) if q), default=-1),
            "rest": round(target) - (n - 1) * block_words,  # words of the last block taken
        })
    recipe = draws.small_table(
        spark, recipe,
        "name: string, source_size: bigint, target: double, whole: bigint, step: bigint, first: bigint, "
        "stretches: array<struct<`from`: bigint, `to`: bigint>>, last: bigint, rest: bigint",
    )

    before = F.sum("length").over(Window.partitionBy("of").orderBy("part")) - F.col("length")
    starts = parts.select(F.col("of").alias("name"), F.col("part").alias("p"), before.alias("before"))
    starts = starts.join(recipe.withColumnRenamed("name", "n"), F.col("name").eqNullSafe(F.col("n"))).drop("n")
    line = Window.partitionBy("of", "part").orderBy("turn", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("end", F.sum("size").over(line)).join(
        starts, F.col("of").eqNullSafe(F.col("name")) & (F.col("part") == F.col("p"))
    )

    def copy(i: Column) -> Column:
        at = i * F.col("source_size") + F.col("before") + F.col("end") - F.col("size")

        def part(block: Column) -> Column:
            place = F.when(block < F.col("whole"), F.pmod(block * F.col("step") + F.col("first"), F.col("whole"))).otherwise(block)
            upto = block * block_words + F.when(place == F.col("last"), F.col("rest")).otherwise(block_words)
            begin = F.greatest(at, block * block_words)
            return F.struct(
                F.greatest(F.lit(0), F.least(at + F.col("size"), upto) - begin).alias("words"), (begin == at).alias("starts"),
                (F.array_position(F.transform("stretches", lambda s: (s["from"] <= place) & (place < s["to"])), F.lit(True)) - 1).cast("int").alias("shard"),
            )

        held = F.sequence(F.floor(at / block_words), F.floor((at + F.greatest("size", F.lit(1)) - 1) / block_words))
        parts = F.filter(F.transform(held, part), lambda p: (p["words"] > 0) & (p["shard"] >= 0))
        return F.struct(
            F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, p: total + p["words"]).alias("words"),
            F.get(parts, F.lit(0))["shard"].alias("shard"), F.get(parts, F.lit(0))["starts"].alias("starts"), F.xxhash64("turn", i).alias("turn"),
        )

    drawn = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), copy), lambda x: x["words"] > 0)
    taken = F.aggregate("draws", F.lit(0).cast("bigint"), lambda total, x: total + x["words"])
    return placed.withColumn("draws", drawn).select(
        *[F.col(f"row.`{c}`") for c in kept.columns],
        F.struct("size", "source_size", "target", taken.alias("taken"), "draws").alias(column),
    )


def mix_documents(docs: DataFrame, shards: int = 8, **plan) -> DataFrame:
    """The mix itself: every copy whose first word is drawn, as a whole document, shard by shard in random order.

    Returns the columns of ``docs``.  ``plan`` goes to :func:`plan_mix`.
    """
    copies = plan_mix(docs, shards=shards, column="_mix", **plan).select("*", F.explode("_mix.draws").alias("_draw")).drop("_mix").where("_draw.starts")
    mixed = copies.repartition("_draw.shard", F.pmod("_draw.turn", F.lit(64))).sortWithinPartitions("_draw.shard", "_draw.turn")
    return mixed.drop("_draw")
