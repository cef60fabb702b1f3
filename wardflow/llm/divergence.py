"""How far the sources of a language differ in the terms they use.

Terms are counted, compared and ranked by fixed-width digests, and their texts are
joined back only for rows that are returned.  The smallest and the largest text behind
the digest of a frequent term show whether several terms share it.  If so, these are
told apart by their texts from there on.

All arithmetic is on whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow import runtime
from wardflow.llm import words

#: Terms hold ASCII letters and everything beyond ASCII.
LETTERS = words.word_table(bytes(b for b in range(128) if not chr(b).isalpha()))
#: Counts that a task adds up before it passes them on.
HELD_ROWS = 2_000_000
SCALE = 1_000_000_000


def _distinct(w: words.Words) -> tuple[pa.Array, np.ndarray]:
    """The different words of some texts, and which of them stands at each place."""
    ends = np.concatenate([[0], np.cumsum(w.ends - w.starts)])
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(w.data[w.data != 0])]
    found = pa.Array.from_buffers(pa.large_string(), len(w.starts), buffers).dictionary_encode()
    return found.dictionary.cast(pa.string()), found.indices.to_numpy()


def count_terms(docs: DataFrame, keys: list[str], digest_bits: int = 64, held_rows: int = HELD_ROWS) -> DataFrame:
    """Occurrences ``n`` of terms, and the ``docs`` that hold them, by some of ``lang``, ``source``, ``digest`` and ``term``.

    Counts are added up within tasks as far as memory allows, so the same keys come from several tasks.
    """
    keep = np.uint64((1 << digest_bits) - 1)

    def counted(batches):
        held, rows = [], 0
        for batch in batches:
            lang, source = (pc.dictionary_encode(batch[c]) for c in ("lang", "source"))
            of = lang.indices.to_numpy() * np.int64(len(source.dictionary)) + source.indices.to_numpy()
            for w in words.read_words(batch["text"], LETTERS):
                if not len(w.hashes):
                    continue
                spelled, code = _distinct(w)
                doc = np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds))
                key = of[w.first + doc] * len(spelled) + code
                order = np.argsort(key, kind="stable")  # and by document within a key
                key, doc = key[order], doc[order]
                new = np.concatenate([[True], key[1:] != key[:-1]])
                first = np.flatnonzero(new)
                in_docs = np.add.reduceat(new | np.concatenate([[True], doc[1:] != doc[:-1]]), first, dtype=np.int64)
                group, term = np.divmod(key[first], len(spelled))
                columns = {
                    "lang": lang.dictionary.take(pa.array(group // len(source.dictionary))),
                    "source": source.dictionary.take(pa.array(group % len(source.dictionary))),
                    "digest": pa.array((w.hashes[order[first]] & keep).view(np.int64)),
                    "term": spelled.take(pa.array(term)),
                    "n": pa.array(np.diff(np.append(first, len(order)))), "docs": pa.array(in_docs),
                }
                held.append(pa.table({c: columns[c] for c in [*keys, "n", "docs"]}))
                rows += len(first)
                if rows > held_rows:
                    held = [_summed(held, keys)]
                    rows = len(held[0])
                    if rows > held_rows // 2:
                        yield from held[0].to_batches()
                        held, rows = [], 0
        if held:
            yield from _summed(held, keys).to_batches()

    kinds = {"digest": "bigint"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in keys)
    return docs.select("lang", "source", "text").mapInArrow(counted, f"{schema}, n bigint, docs bigint")


def _summed(tables: list[pa.Table], keys: list[str]) -> pa.Table:
    return pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum"), ("docs", "sum")]).rename_columns([*keys, "n", "docs"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Share of a term in parts of ``SCALE``, smoothed, from 1."""
    whole = lambda c: c.cast("decimal(27,0)")
    share = F.call_function("div", whole(count + 2) * F.lit(SCALE).cast("decimal(10,0)"), whole(total + 2 * terms))
    return F.when(terms > 0, 1 + share)


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, digest_bits: int = 64) -> DataFrame:
    """Compares the sources of every language by the terms that at least ``min_docs`` of its documents hold.

    ``docs`` needs ``text``, ``lang`` and ``source``, where NULL reads as empty; other
    columns are ignored and repeated rows count each.  Terms are runs of letters and
    non-ASCII characters, A-Z lower-cased.  A term's share p of a source or language is
    ``1 + floor(SCALE * (count + 2) / (N + 2 * V))``: V terms are kept for the language
    and N is their number of occurrences there.  Two shares differ by
    ``floor((p - q)**2 / (p + q))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  Part ``pair`` has
    every other source of the language with the sum over all kept terms.  Part ``term`` has
    the ``top`` terms that the source uses more than its language does.  Ties go to the
    smaller item.  Without documents there are no rows.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    docs = docs.select(text("lang"), text("source"), text("text"))

    # digests alone decide which terms may be frequent enough; one shuffle serves both sums
    added = count_terms(docs, ["lang", "source", "digest"], digest_bits).repartition("lang", "digest")
    added = added.groupBy("lang", "digest", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    held = F.sum("docs").over(Window.partitionBy("lang", "digest"))
    terms = added.withColumn("held", held).where(F.col("held") >= min_docs).select(
        "lang", "digest", F.lit("").alias("split"), "source", "n", "docs"
    )
    terms = runtime.cut_lineage(terms)
    texts = count_terms(docs, ["digest", "term"], digest_bits).join(terms.select("digest").distinct(), "digest", "left_semi")
    texts = runtime.cut_lineage(texts.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")))
    shared = texts.where("term != last").select("digest")
    if not shared.isEmpty():  # count their terms apart, by text
        apart = count_terms(docs, ["lang", "source", "digest", "term"], digest_bits).join(shared, "digest", "left_semi")
        apart = apart.groupBy("lang", "digest", F.col("term").alias("split"), "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        terms = runtime.cut_lineage(terms.join(shared, "digest", "left_anti").unionByName(apart))
    key = ["lang", "digest", "split"]  # split: the term itself where its digest has several
    whole = terms.groupBy(*key).agg(F.sum("n").alias("all"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs")
    of_lang = whole.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all").alias("lang_total"))
    kept = runtime.cut_lineage(terms.drop("docs").join(whole, key))

    # every source with its totals, sources without kept terms included
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("own_terms"))
    sources = docs.select("lang", "source").distinct().join(of_lang, "lang", "left").join(totals, ["lang", "source"], "left")
    sources = sources.na.fill(0)
    sources = sources.withColumn("p0", _share(F.lit(0), F.col("total"), F.col("terms")))
    sources = runtime.cut_lineage(sources)

    shares = kept.join(sources.select("lang", "source", "total", "terms", "lang_total", "p0"), ["lang", "source"])
    shares = shares.select(
        "source", *key, "p0", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("all"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    shares = runtime.cut_lineage(shares)
    return _pairs(shares, sources, key).unionByName(_terms(shares, texts, top))


def _pairs(shares: DataFrame, sources: DataFrame, key: list[str]) -> DataFrame:
    """Part ``pair``.

    A term that a source lacks has share ``p0`` there, so only terms that both sources
    hold need a join.  The others follow from how many terms of a source have which share.
    """
    a, b = sources.alias("a"), sources.alias("b")
    pairs = a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.source") != F.col("b.source"))).select(
        "a.lang", "a.source", F.col("b.source").alias("item"), F.col("a.p0").alias("p0"), F.col("b.p0").alias("q0"),
        (F.col("a.terms") - F.col("a.own_terms") - F.col("b.own_terms")).alias("rest"),
    )
    none = _gap(F.col("p0"), F.col("q0"))
    lacking = pairs.select("lang", "source", "item", F.when(F.col("rest") != 0, F.col("rest") * none).otherwise(0).alias("value"))

    # terms of one source against their absence in the other, in both directions
    levels = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("terms"))
    one = levels.join(pairs.select("lang", "source", "item", "q0"), ["lang", "source"]).groupBy("lang", "source", "item").agg(
        F.sum(F.col("terms") * _gap(F.col("p"), F.col("q0"))).alias("value")
    )
    other = one.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    # terms of both: the true difference in place of the two above
    held = shares.select("source", *key, "p", "p0")
    same = held.withColumnsRenamed({"source": "item", "p": "q", "p0": "q0"})
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "p0", "q0"))
    both = held.join(same, key).where("source < item").groupBy("lang", "source", "item").agg(
        F.sum(_gap(p, q) - _gap(p, q0) - _gap(p0, q) + _gap(p0, q0)).alias("value")
    )
    back = both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    parts = lacking.unionByName(one).unionByName(other).unionByName(both).unionByName(back)
    summed = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _terms(shares: DataFrame, texts: DataFrame, top: int) -> DataFrame:
    """Part ``term``; texts join once only rows that may be among the first ``top`` are left."""
    more = shares.where("p > q").select("lang", "source", "digest", "split", _gap(F.col("p"), F.col("q")).alias("value"))
    place = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    best = more.withColumn("place", F.rank().over(place)).where(F.col("place") <= top)
    named = best.join(texts, "digest").withColumn("item", F.when(F.col("term") != F.col("last"), F.col("split")).otherwise(F.col("term")))
    rank = F.row_number().over(place.orderBy(F.desc("value"), "item"))
    return named.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", "source", F.lit("term").alias("part"), "item", "value", "rank"
    )
