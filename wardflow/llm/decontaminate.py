"""Finding benchmark passages in documents.

Every benchmark item is cut into windows of consecutive words, and each window
is a set of word shingles.  A document that holds a window holds all of its
shingles, so the rarest one is prefix enough: windows are indexed by the shingle
that all documents together hold least often.  Where a document has that shingle,
its place says where the window would start, the document's ends say whether it
fits, and then all words are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm import words

SHINGLE = 3
#: Benchmark text that one index in a task's memory holds.
BLOCK_BYTES = 8 << 20
FLAGS = 1 << 20

FOUND = "struct<n_words: bigint, n_hit: bigint, items: array<bigint>, spans: array<struct<start: int, end: int>>>"


@dataclass
class Windows:
    """Windows of some items: window ``i`` covers ``length[i]`` words of ``hashes`` from ``start[i]``."""

    hashes: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    shingles: dict[int, np.ndarray]  # by number of words: the shingle at each place of hashes

    @classmethod
    def of(cls, texts: list[str | None], size: int) -> Windows:
        held, start, length, item, at = [], [], [], [], 0
        for w in words.read_words(pa.array(texts, pa.string()), words.LETTERS_AND_DIGITS):
            for i, (a, b) in enumerate(zip(w.bounds, w.bounds[1:], strict=False)):
                n = min(size, b - a)
                if n:
                    places = np.arange(a, b - n + 1) + at
                    start.append(places)
                    length.append(np.full(len(places), n))
                    item.append(np.full(len(places), w.first + i))
            held.append(w.hashes)
            at += len(w.hashes)
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        hashes = np.concatenate(held) if held else np.zeros(0, np.uint64)
        return cls(hashes, join(start), join(length), join(item), {k: words.shingles(hashes, k) for k in range(1, SHINGLE + 1)})

    def widths(self) -> np.ndarray:
        """Words in each window's shingles."""
        return np.minimum(self.length, SHINGLE)


class Keys:
    """Sorted hashes with a bitmap in front, to look up long arrays fast."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.flags = np.zeros(FLAGS, bool)
        self.flags[(self.keys & np.uint64(FLAGS - 1)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``hashes`` that are keys, and which key each is."""
        at = np.flatnonzero(self.flags[(hashes & np.uint64(FLAGS - 1)).astype(np.int64)])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        return at[same], key[same]


def _inside(w: words.Words, size: int) -> np.ndarray:
    """Shingles of a slice of texts, with 0 for those that run over a text's end."""
    found = words.shingles(w.hashes, size)
    for back in range(1, size):
        edge = w.bounds[1:-1] - back
        found[edge[(edge >= 0) & (edge < len(found))]] = 0
    return found


def shingle_counts(docs: DataFrame, keys: dict[int, Keys]) -> dict[int, np.ndarray]:
    """How often all documents hold each of the keys."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def count(batches):
        total = {k: np.zeros(len(v.keys), np.int64) for k, v in shared.value.items()}
        for batch in batches:
            for w in words.read_words(batch.column("text"), words.LETTERS_AND_DIGITS):
                for k, known in shared.value.items():
                    total[k] += np.bincount(known.find(_inside(w, k))[1], minlength=len(known.keys))
        for k, n in total.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), k), pa.int32()), pa.array(at, pa.int32()), pa.array(n[at])], ["k", "at", "n"]
            )

    rows = docs.select("text").mapInArrow(count, "k int, at int, n bigint").groupBy("k", "at").agg(F.sum("n").alias("n"))
    out = {k: np.zeros(len(v.keys), np.int64) for k, v in keys.items()}
    for r in rows.collect():  # at most one row for each shingle of the block
        out[r["k"]][r["at"]] = r["n"]
    return out


@dataclass
class Index:
    windows: Windows
    items: list[int | None]
    keys: dict[int, Keys]
    first: dict[int, np.ndarray]  # by key: its first entry below
    window: dict[int, np.ndarray]
    offset: dict[int, np.ndarray]  # of the rarest shingle in its window

    @classmethod
    def build(cls, docs: DataFrame, items: list[tuple[int | None, str | None]], size: int) -> Index:
        found = Windows.of([text for _, text in items], size)
        widths = found.widths()
        every = {}
        for k in np.unique(widths).tolist():
            own = np.flatnonzero(widths == k)
            spread = np.concatenate([found.start[own] + i for i in range(int(found.length[own].max()) - k + 1)])
            every[k] = Keys(found.shingles[k][np.minimum(spread, len(found.shingles[k]) - 1)])
        counts = shingle_counts(docs, every) if every else {}
        keys, first, window, offset = {}, {}, {}, {}
        for k in every:
            own = np.flatnonzero(widths == k)
            best, least = np.zeros(len(own), np.int64), np.full(len(own), np.iinfo(np.int64).max)
            for i in range(int(found.length[own].max()) - k + 1):
                fits = i + k <= found.length[own]
                at = np.minimum(found.start[own] + i, len(found.shingles[k]) - 1)
                n = counts[k][np.searchsorted(every[k].keys, found.shingles[k][at]).clip(max=len(every[k].keys) - 1)]
                better = fits & (n < least)
                best[better], least[better] = i, n[better]
            own, best = own[least > 0], best[least > 0]  # no document holds the others
            rarest = found.shingles[k][found.start[own] + best]
            order = np.argsort(rarest, kind="stable")
            if len(order):
                keys[k] = Keys(rarest)
                first[k] = np.append(np.searchsorted(rarest[order], keys[k].keys), len(order))
                window[k], offset[k] = own[order], best[order]
        return cls(found, [i for i, _ in items], keys, first, window, offset)

    def occurrences(self, w: words.Words) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a window starts in a slice of texts, and the window."""
        starts, found, of = [], [], self.windows
        text_start = np.repeat(w.bounds[:-1], np.diff(w.bounds))
        text_end = np.repeat(w.bounds[1:], np.diff(w.bounds))
        for k, keys in self.keys.items():
            at, key = keys.find(_inside(w, k))
            n = self.first[k][key + 1] - self.first[k][key]
            entry = np.repeat(self.first[k][key], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at, window = np.repeat(at, n), self.window[k][entry]
            start = at - self.offset[k][entry]
            fits = (start >= text_start[at]) & (start + of.length[window] <= text_end[at]) if len(at) else at.astype(bool)
            start, window = start[fits], window[fits]
            for i in range(int(of.length.max())):
                same = i >= of.length[window]
                more = np.flatnonzero(~same)
                same[more] = w.hashes[start[more] + i] == of.hashes[of.start[window[more]] + i]
                start, window = start[same], window[same]
            starts.append(start)
            found.append(window)
        return (np.concatenate(starts), np.concatenate(found)) if starts else (np.zeros(0, np.int64),) * 2


def _merged(old: dict | None, n_words: int, hit: np.ndarray, items: set) -> dict:
    """What one text holds, with what earlier blocks of the benchmark found."""
    if old:
        for s in old["spans"]:
            hit[s["start"] : s["end"]] = True
        items |= set(old["items"])
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    spans = [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]
    return {"n_words": n_words, "n_hit": int(hit.sum()), "items": sorted(items, key=lambda x: (x is None, x)), "spans": spans}


def _mark(docs: DataFrame, index: Index, column: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    again = column in docs.columns
    kind = T.StructType([f for f in docs.schema.fields if f.name != column]).add(column, T.DataType.fromDDL(FOUND))
    arrow = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
                       ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def mark(batches):
        index = shared.value
        for batch in batches:
            before = batch.column(column) if again else None
            out = []
            for w in words.read_words(batch.column("text"), words.LETTERS_AND_DIGITS):
                start, window = index.occurrences(w)
                text = np.searchsorted(w.bounds, start, "right") - 1
                order = np.argsort(text, kind="stable")
                start, window, text = start[order], window[order], text[order]
                n_words = np.diff(w.bounds)
                cut = np.searchsorted(text, np.arange(len(n_words) + 1))
                for i, n in enumerate(n_words.tolist()):
                    old = before[w.first + i].as_py() if again else None
                    a, b = cut[i], cut[i + 1]
                    if a == b:
                        out.append(old or {"n_words": n, "n_hit": 0, "items": [], "spans": []})
                        continue
                    steps = np.zeros(n + 1, np.int64)
                    np.add.at(steps, start[a:b] - w.bounds[i], 1)
                    np.add.at(steps, start[a:b] - w.bounds[i] + index.windows.length[window[a:b]], -1)
                    items = {index.items[j] for j in np.unique(index.windows.item[window[a:b]])}
                    out.append(_merged(old, n, np.cumsum(steps[:-1]) > 0, items))
            kept = [f.name for f in kind.fields[:-1]]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(out, arrow)], [*kept, column])

    return docs.mapInArrow(mark, kind)


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, column: str = "passages") -> DataFrame:
    """Adds to every document which benchmark items' windows it holds, and where.

    Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z
    lower-cased.  A window is ``size`` consecutive words of an item; an item of
    fewer words is one window, one without words has none.  ``column`` (replaced
    if ``docs`` has it) holds ``n_words``, ``n_hit`` (words inside any occurrence
    of a window), the distinct ``items`` and the ``spans`` of hit words.  A NULL
    text has no words.  Words are compared by 64-bit hashes.

    The benchmark is indexed in blocks of bounded size; documents pass through
    one block after the other in the same tasks.
    """
    bench = benchmark.select(F.col("item_id").cast("bigint").alias("id"), "text")
    total = bench.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    out = docs.drop(column)
    for i in range(blocks):
        rows = bench.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == i).collect()
        out = _mark(out, Index.build(docs, [tuple(r) for r in rows], size), column)
    return out
