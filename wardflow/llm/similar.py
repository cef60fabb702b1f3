"""Exact Jaccard self-join of documents on word n-grams.

Two documents link when their sets of distinct word n-grams overlap enough.
Documents with equal sets are one node from the start.  Every node lists its
n-grams rarest first; two linked nodes must share at least two n-grams among
the first few of that list, so only these prefixes are matched: by single
n-grams where few nodes hold them, by pairs of n-grams where many do.  Position
and size bounds, and a bitmap bound on the sets' difference, discard almost all
other candidates before the sets themselves are compared.

Candidates come in two steps.  First every node meets one random holder of each
of its n-grams, at most one candidate per row.  Then only holders that are still in
different components meet each other, so a large group of near copies is joined
without listing all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow import runtime
from wardflow.llm import words
from wardflow.operators.graph import connected_components

#: Counters that all n-grams of the corpus are hashed to, in chunks of one row each.
COUNTERS = 1 << 18
CHUNKS = 16
#: An n-gram that more nodes than this hold in their prefixes is matched in pairs.
MANY = 64


def _text_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for w in words.read_words(batch.column("text"), words.BLANKS):
        for i, (a, b) in enumerate(zip(w.bounds, w.bounds[1:], strict=False)):
            yield w.first + i, words.shingle_set(w.hashes[a:b], size)


def ngram_counters(docs: DataFrame, size: int) -> np.ndarray:
    """Number of n-grams of all documents by hash counter: a table of fixed size, whatever the corpus."""

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            held = [s for _, s in _text_sets(batch, size)]
            if held:
                slots = np.concatenate(held) & np.uint64(COUNTERS - 1)
                total += np.bincount(slots.astype(np.int64), minlength=COUNTERS)
        if total.any():
            parts = total.reshape(CHUNKS, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(CHUNKS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["chunk", "counts"],
            )

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())],
            ["chunk", "counts"],
        )

    kind = "chunk int, counts binary"
    rows = docs.select("text").mapInArrow(count, kind).repartition(CHUNKS, "chunk").mapInArrow(add, kind).collect()
    out = np.zeros((CHUNKS, COUNTERS // CHUNKS), np.int64)
    for r in rows:
        out[r["chunk"]] = np.frombuffer(r["counts"], np.int64)
    return out.reshape(-1)


def rarity_levels(counters: np.ndarray) -> np.ndarray:
    """0 for counters near the median, else the logarithm of what frequent n-grams add to it."""
    usual = np.median(counters)
    excess = np.maximum(0, counters - usual - 6 * np.sqrt(usual) - 8)
    return np.where(excess > 0, np.log2(excess + 1).astype(np.int64) + 1, 0).astype(np.uint8)


def _bitmap(found: np.ndarray) -> bytes:
    """Parity of the n-grams on each of some bits, about twice as many as there are n-grams."""
    bits = 1 << max(8, int(len(found)).bit_length() + 1)
    slots = ((found >> np.uint64(20)) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=bits).astype(np.uint8) & 1, bitorder="little").tobytes()


def apart(a: bytes, b: bytes) -> int:
    """A lower bound of how many n-grams only one of two sets holds."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _fold(bitmap: bytes) -> list[int]:
    """The bitmap folded to four numbers of 64 bits."""
    x = np.frombuffer(bitmap, np.uint8)
    while len(x) > 32:
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return x.view(np.int64).tolist()


class Overlap:
    """The condition ``100 * shared >= percent * union`` in the forms that the join needs."""

    def __init__(self, percent: int):
        self.percent = percent

    def prefix(self, n: int) -> int:
        """N-grams of the list's start of which two linked sets share at least two."""
        return n - -(-self.percent * n // 100) + 2

    def possible(self, a: str, b: str):
        """Whether sizes and positions in two prefixes leave room for enough shared n-grams."""
        n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
        shared = self.percent * (n + m)  # times (100 + percent)
        room = lambda side: (100 + self.percent) * (F.col(f"{side}.n") - F.col(f"{side}.before")) >= shared
        return (100 * F.least(n, m) >= self.percent * F.greatest(n, m)) & room(a) & room(b)

    def close(self, a: str, b: str):
        """Whether the folded bitmaps leave room for enough shared n-grams."""
        apart = sum(F.bit_count(F.col(f"{a}.fold")[i].bitwiseXOR(F.col(f"{b}.fold")[i])) for i in range(4))
        both = F.col(f"{a}.n") + F.col(f"{b}.n")
        return 100 * (both - apart) >= self.percent * (both + apart)

    def holds(self, n: int, m: int, shared: int) -> bool:
        return 100 * shared >= self.percent * (n + m - shared)

    def may_hold(self, n: int, m: int, apart: int) -> bool:
        return 100 * (n + m - apart) >= self.percent * (n + m + apart)


def document_sets(docs: DataFrame, size: int, overlap: Overlap, levels) -> DataFrame:
    """Per document: ``doc_id``, set size ``n``, ``digest`` of the set, its prefix and bitmap."""

    def describe(batches):
        level = levels.value
        for batch in batches:
            n, digest, prefix, bitmap, fold = [], [], [], [], []
            for _, found in _text_sets(batch, size):
                n.append(len(found))
                digest.append(hashlib.md5(found.tobytes()).digest() if len(found) else None)
                by_level = np.argsort(level[(found & np.uint64(COUNTERS - 1)).astype(np.int64)], kind="stable")
                prefix.append(found[by_level[: overlap.prefix(len(found))]].view(np.int64) if len(found) else [])
                bitmap.append(_bitmap(found))
                fold.append(_fold(bitmap[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(digest, pa.binary()),
                 pa.array(prefix, pa.list_(pa.int64())), pa.array(bitmap, pa.binary()),
                 pa.array(fold, pa.list_(pa.int64()))],
                ["doc_id", "n", "digest", "prefix", "bitmap", "fold"],
            )

    kind = "doc_id bigint, n bigint, digest binary, prefix array<bigint>, bitmap binary, fold array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(describe, kind)


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, overlap: Overlap) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose sets really overlap enough."""

    def close(batches):
        for batch in batches:
            cols = [batch[c].to_pylist() for c in ("n", "m", "bitmap", "other")]
            yield batch.filter(pa.array([overlap.may_hold(n, m, apart(x, y)) for n, m, x, y in zip(*cols, strict=True)], pa.bool_()))

    def sets(batches):
        for batch in batches:
            rows, found = [], []
            node, digest = batch["node"].to_pylist(), batch["digest"].to_pylist()
            for i, s in _text_sets(batch, size):
                if len(s) and hashlib.md5(s.tobytes()).digest() == digest[i]:
                    rows.append(node[i])
                    found.append(s.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(found, pa.binary())], ["node", "found"])

    def linked(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch["found"].to_pylist(), batch["other"].to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                keep.append(overlap.holds(len(x), len(y), len(np.intersect1d(x, y, assume_unique=True))))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = nodes.select(F.col("node").alias("a"), "n", "bitmap")
    right = nodes.select(F.col("node").alias("b"), F.col("n").alias("m"), F.col("bitmap").alias("other"))
    near = pairs.join(left, "a").join(right, "b").select("a", "b", "n", "m", "bitmap", "other")
    near = runtime.cut_lineage(near.mapInArrow(close, near.schema).select("a", "b"))
    wanted = near.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "digest", "first"), "node")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("first"), "text").join(
        wanted.withColumnRenamed("first", "id"), F.col("first").eqNullSafe(F.col("id"))
    )
    held = texts.select("node", "digest", "text").mapInArrow(sets, "node bigint, found binary").dropDuplicates(["node"])
    held = runtime.cut_lineage(held)
    full = near.join(held.withColumnRenamed("node", "a"), "a").join(
        held.select(F.col("node").alias("b"), F.col("found").alias("other")), "b"
    )
    return runtime.cut_lineage(full.select("a", "b", "found", "other").mapInArrow(linked, "a bigint, b bigint"))


def _meet(rows: DataFrame, overlap: Overlap) -> DataFrame:
    """Pairs of nodes of different components that share a ``key`` where their bounds allow a link."""
    return rows.alias("x").join(
        rows.alias("y"),
        (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node"))
        & (F.col("x.component") != F.col("y.component")) & overlap.possible("x", "y") & overlap.close("x", "y"),
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def similar_documents(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Components of documents whose sets of word n-grams link them.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  Two
    documents link when ``100 * shared >= percent * union`` over their distinct
    n-grams of ``size`` words.  A text of fewer words is one n-gram; a NULL or
    blank text has none and links with nothing.  ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored.  Repeated rows stay repeated.  N-grams
    are compared by 64-bit hashes.

    Returns per document ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    ``doc_id`` that links reach, itself included; NULL only if all ids are NULL).
    """
    docs, overlap = docs.select("doc_id", "text"), Overlap(percent)
    levels = docs.sparkSession.sparkContext.broadcast(rarity_levels(ngram_counters(docs, size)))
    # stored by column, as most steps need only some
    folder = runtime.run_folder(docs.sparkSession, "shingles")
    document_sets(docs, size, overlap, levels).select(F.monotonically_increasing_id().alias("node"), "*").write.parquet(folder)
    sets = docs.sparkSession.read.parquet(folder)
    # one of the rows that hold a set stands for it, under its short number
    by_id = F.min(F.struct(F.col("doc_id").isNull().alias("lacks"), F.col("doc_id").alias("first"), "node")).alias("x")
    heads = sets.where("digest is not null").groupBy("digest").agg(by_id).select("x.node", "x.first")
    nodes = sets.join(runtime.cut_lineage(heads), "node")

    # sets this small link only if they are equal
    least = -(-percent // (100 - percent)) if percent < 100 else None
    listed = nodes.where(F.col("n") >= least) if least else nodes.where("false")
    held = listed.select("node", "n", F.posexplode("prefix").alias("at", "key"))
    # one shared n-gram may stand before this one
    held = held.select("node", F.col("n").cast("int").alias("n"), "key", F.greatest(F.col("at") - 1, F.lit(0)).alias("before"))
    common = held.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    held = runtime.cut_lineage(held.join(common, "key")).withColumn("turn", F.xxhash64("key", "node"))

    # each holder of an n-gram and one holder picked at random
    picked = held.groupBy("key").agg(F.min(F.struct("turn", "node", "n", "before")).alias("y"))
    picked = picked.select("key", "y.node", "y.n", "y.before")
    some = held.alias("x").join(
        picked.alias("y"),
        (F.col("x.key") == F.col("y.key")) & (F.col("x.node") != F.col("y.node")) & overlap.possible("x", "y"),
    )
    some = some.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    links = _verified(some, nodes, docs, size, overlap)
    parts = runtime.cut_lineage(connected_components(links, "a", "b"))

    held = held.join(parts, "node", "left").withColumn("component", F.coalesce("component_id", "node"))
    open_keys = held.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    held = held.drop("component_id").join(open_keys.select("key"), "key", "left_semi").join(nodes.select("node", "fold"), "node")
    held = runtime.cut_lineage(held)
    single = held.where(F.col("holders") <= MANY)
    many = held.where(F.col("holders") > MANY).groupBy("node", "n", "component", "fold").agg(
        F.sort_array(F.collect_list(F.struct("before", "key"))).alias("k")
    )
    many = many.select("*", F.posexplode("k").alias("i", "x")).select(
        "node", "n", "component", "fold", "x", F.explode(F.expr("slice(k, i + 2, size(k))")).alias("y")
    )
    many = many.select(
        "node", "n", "component", "fold", F.col("y.before").alias("before"),
        F.xxhash64(F.least("x.key", "y.key"), F.greatest("x.key", "y.key")).alias("key"),
    )
    rest = _meet(single, overlap).unionByName(_meet(many, overlap)).distinct()
    links = _verified(rest, nodes, docs, size, overlap)
    parts = connected_components(parts.select(F.col("node").alias("a"), F.col("component_id").alias("b")).unionByName(links), "a", "b")
    whole = nodes.select("node", "digest", "first").join(parts, "node", "left").withColumn("component", F.coalesce("component_id", "node"))
    smallest = whole.groupBy("component").agg(F.min("first").alias("component_id"))
    named = whole.drop("component_id").join(smallest, "component").select(F.col("digest").alias("of"), "component_id")
    return sets.join(named, F.col("digest") == F.col("of"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
