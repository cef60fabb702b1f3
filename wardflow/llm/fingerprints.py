"""Near duplicates by 64-bit SimHash fingerprints, found with multi-index hashing.

A fingerprint is cut into segments.  Two fingerprints that differ in few bits
differ in even fewer within at least one segment, so each one looks up its own
segments and those a bit or so away in a table of all fingerprints by segment, and
only what it finds there is compared in full.

Segments that very many fingerprints share would mean comparing them all with each
other.  Those meet at half way instead: each names all fingerprints within half the
distance, and two that name the same one are linked without being compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow import runtime
from wardflow.operators.graph import connected_components

BITS = 64
SEED = 42
PIECE_BYTES = 1 << 20
BLANK = re.compile(rb"\s")
#: Fingerprints that share a segment are compared one by one up to this many.
CROWD = 2048


def word_runs(text: bytes, size: int) -> Iterator[list[bytes]]:
    """Words of a text in bounded pieces; each piece repeats the last ``size - 1`` words of the one before."""
    at, words = 0, []
    while at < len(text):
        blank = BLANK.search(text, at + PIECE_BYTES)
        to = blank.start() if blank else len(text)
        words = words[max(0, len(words) - size + 1) :] + text[at:to].lower().split()
        at = to
        if len(words) >= size or at >= len(text):
            yield words


def simhash(text: str | None, size: int = 4) -> int:
    """Fingerprint of a text: each bit is the majority among the XXH64 hashes of all runs of ``size`` words.

    Words are runs of anything but ASCII white space, A-Z lower-cased, joined by one
    blank.  A text of fewer words is one run; one without words has fingerprint 0.
    """
    total, ones = 0, np.zeros(BITS, np.int64)
    for words in word_runs((text or "").encode(), size):
        if not words or (total and len(words) < size):
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        runs = zip(starts.tolist(), ends[min(size, len(words)) - 1 :].tolist(), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed number) of every row."""

    def hashed(batches):
        for batch in batches:
            found = np.array([simhash(t.as_py(), size) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(hashed, "doc_id bigint, fingerprint bigint")


def _ball(width: int, radius: int) -> str:
    """SQL array of all numbers of ``width`` bits with at most ``radius`` bits set."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    return f"array({', '.join(f'{m}L' for m in masks)})"


def _segments(nodes: DataFrame, segments: int, radius: int | None = None) -> DataFrame:
    """Rows ``segment``, ``value``, ``own`` per fingerprint: its own values, or with ``radius`` also those near and below them."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    parts = []
    for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
        own = f"shiftrightunsigned(fingerprint, {low}) & {(1 << high - low) - 1}L"
        near = f"array({own})" if radius is None else f"filter(transform({_ball(high - low, radius)}, m -> m ^ ({own})), v -> v <= ({own}))"
        parts.append(f"transform({near}, v -> struct({i} AS segment, v AS value, {own} AS own))")
    listed = nodes.select("fingerprint", F.explode(F.expr(f"concat({', '.join(parts)})")).alias("s"))
    return listed.select("fingerprint", "s.segment", "s.value", "s.own")


def _meet_half_way(crowd: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints of ``crowd`` within ``distance`` of each other."""
    bit = "shiftleft(1L, {})".format
    near, step = [F.expr("array(0L)")], F.expr(f"transform(sequence(0, {BITS - 1}), i -> {bit('i')})")
    for _ in range(-(-distance // 2)):  # one more bit each time; the same bit twice cancels out
        near.append(F.array_distinct(F.flatten(F.transform(near[-1], lambda m: F.transform(step, lambda b: m.bitwiseXOR(b))))))
    masks = F.array_distinct(F.concat(*near))
    named = crowd.select("fingerprint", F.explode(masks).alias("mask"))
    named = named.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("half"), F.bit_count("mask").alias("away"))
    # of two that meet, one is at most half the distance away, rounded down
    hosts = named.where(F.col("away") <= distance // 2).groupBy("half").agg(F.min("fingerprint").alias("host"))
    return named.join(hosts, "half").where("fingerprint != host").select(
        F.col("fingerprint").alias("a"), F.col("host").alias("b")
    ).distinct()


def near_links(nodes: DataFrame, distance: int = 4, segments: int = 3, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprint`` values that differ in at most ``distance`` bits.

    Every such pair is linked, directly or through others; no other pair is.
    """
    table = _segments(nodes, segments).select("segment", "value", F.col("fingerprint").alias("held"))
    probes = _segments(nodes, segments, distance // segments)
    full = table.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > crowd)
    full = runtime.cut_lineage(full.select("segment", "value"))
    place = ["segment", "value"]
    met = probes.join(table.join(full, place, "left_anti"), place).where(
        (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("held"))) <= distance)
        & ((F.col("value") < F.col("own")) | (F.col("fingerprint") < F.col("held")))
    )
    links = met.select(F.col("fingerprint").alias("a"), F.col("held").alias("b")).distinct()
    if full.isEmpty():
        return links
    crowded = probes.join(full, place, "left_semi").select("fingerprint").distinct()
    return links.unionByName(_meet_half_way(runtime.cut_lineage(crowded), distance))


def near_duplicates(
    docs: DataFrame, size: int = 4, distance: int = 4, segments: int = 3, crowd: int = CROWD
) -> DataFrame:
    """Groups of documents that chains of similar fingerprints connect.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Repeated rows
    stay repeated.  NULL and blank texts have fingerprint 0 and link like any other.
    With more ``segments`` a fingerprint looks up fewer places that hold more each;
    the result is the same.

    Returns per document ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` that links reach, itself included (NULL only if all of them are NULL).
    """
    prints = runtime.cut_lineage(fingerprints(docs, size))
    nodes = runtime.cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    parts = connected_components(near_links(nodes, distance, segments, crowd), "a", "b")
    whole = nodes.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component_id", "fingerprint").alias("part")
    )
    smallest = whole.groupBy("part").agg(F.min("first").alias("component_id"))
    return prints.join(whole.join(smallest, "part").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
