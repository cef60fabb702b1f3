"""A uniform shuffle of a table into shards of exact size.

Rows are first dealt to source blocks by a hash of their content.  One random
table, with the blocks' sizes as row sums and the target cells' sizes as column
sums, says how many rows go from each block to each cell: the same counts that a
uniform permutation of all rows would give.  Every block permutes its rows and
hands them out by these counts, and every cell permutes what it receives.  Large
shards consist of several cells, so no task holds a whole shard.

Everything runs as DataFrame operations; the driver reads one count per block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm import draws

BLOCKS = 1024
CELL_ROWS = 2_000_000
MOST_CELLS = 1024


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 7) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to every row.

    Shard sizes differ by one row at most.  The columns replace any of the same
    names.  The result depends on the rows and the seed alone, not on how the
    table is stored; equal rows are interchangeable.  Nulls count as values.
    """
    spark, kept = docs.sparkSession, docs.drop("shard", "slot")
    own = [F.col(f"`{c}`") for c in kept.columns]
    mixed = kept.select(F.struct(*own).alias("row"), F.xxhash64(F.lit(seed), *own).alias("turn"))
    mixed = mixed.withColumn("block", F.pmod("turn", F.lit(BLOCKS)).cast("int"))
    sizes = {r["block"]: r["count"] for r in mixed.groupBy("block").count().orderBy("block").collect()}
    total = sum(sizes.values())
    cells = max(1, min(MOST_CELLS // shards, -(-total // (shards * CELL_ROWS))))
    targets = [n for shard in draws.even_parts(total, shards) for n in draws.even_parts(shard, cells)]
    table = draws.split_table(np.random.default_rng(seed), list(sizes.values()), targets)
    rows = [{"of": b, "ends": np.cumsum(counts).tolist()} for b, counts in zip(sizes, table, strict=True)]
    # at most BLOCKS x MOST_CELLS counts
    ends = F.broadcast(draws.small_table(spark, rows, "of: int, ends: array<bigint>"))

    local = Window.partitionBy("block").orderBy(F.xxhash64("turn", F.lit(1)), "turn")
    dealt = mixed.withColumn("rank", F.row_number().over(local)).join(ends, F.col("block") == F.col("of"))
    dealt = dealt.select("row", "turn", F.size(F.filter("ends", lambda end: end < F.col("rank"))).alias("cell"))
    again = Window.partitionBy("cell").orderBy(F.xxhash64("turn", F.lit(2)), "turn")
    starts = [sum(targets[i - i % cells : i]) for i in range(len(targets))]
    start = F.broadcast(draws.small_table(spark, [{"to": i, "start": s} for i, s in enumerate(starts)], "to: int, start: bigint"))
    placed = dealt.withColumn("rank", F.row_number().over(again)).join(start, F.col("cell") == F.col("to"))
    return placed.select(
        *[F.col(f"row.`{c}`") for c in kept.columns],
        F.floor(F.col("cell") / cells).cast("int").alias("shard"),
        (F.col("start") + F.col("rank") - 1).alias("slot"),
    )
