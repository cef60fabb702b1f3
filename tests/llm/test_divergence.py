"""Differences between sources against a plain count of every term."""

import random
import re
from collections import Counter, defaultdict

import pytest

from wardflow.llm import divergence
from wardflow.llm.divergence import source_divergence

DOCS = "doc_id bigint, text string, lang string, source string, item string"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_docs, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = TERM.findall((text or "").translate(LOWER))
        groups[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        counts = {s: c for (other, s), c in groups.items() if other == lang}
        counts_all = sum(counts.values(), Counter())

        def share(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        shares, q = {s: share(c) for s, c in counts.items()}, share(counts_all)
        for s, p in shares.items():
            pairs = [(-sum(gap(p[t], r[t]) for t in kept), o.encode()) for o, r in shares.items() if o != s]
            terms = [(-gap(p[t], q[t]), t.encode()) for t in kept if counts[s][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    vocabulary = [a + b for a in ("Ab", "ça", "ß", "日本", "zz", "Q") for b in ("x", "Yé", "o", "lm", "")] + ["Zug", "zug", "ZUG"]
    rows = []
    for _ in range(150):
        lang, source = rng.choice(["en", "de", None, ""]), rng.choice(["web", "books", "mail", None, "é"])
        weights = [1 + (hash_ * 7 + len(source or "")) % 5 for hash_ in range(len(vocabulary))]
        text = "".join(w + rng.choice([" ", "-", "7", "\n", "`"]) for w in rng.choices(vocabulary, weights, k=rng.randint(0, 40)))
        rows.append((text, lang, source))
    return rows + [(None, "en", "empty"), ("", "only", "one"), ("", "only", "two"), ("same same", "fr", "a")] + [("copy of it", "en", "web")] * 9


@pytest.mark.parametrize(("min_docs", "digest_bits"), [(10, 64), (3, 64), (3, 4), (10, 2), (1000, 64)])
def test_equals_a_plain_count(spark, min_docs, digest_bits):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], DOCS)
    found = source_divergence(df, min_docs=min_docs, top=4, digest_bits=digest_bits)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain(rows, min_docs, 4)


def test_counts_passed_on_early_add_up(spark):
    rows = [(i, text, "en", source or "", "x") for i, (text, _, source) in enumerate(made_up_rows())]
    df = spark.createDataFrame(rows, DOCS).coalesce(2)
    expected = Counter(), Counter()
    for _, text, _, source, _ in rows:
        terms = [(source, t) for t in TERM.findall((text or "").translate(LOWER))]
        expected[0].update(terms)
        expected[1].update(set(terms))
    for held in (5, 40, 10**6):
        found = Counter(), Counter()
        for r in divergence.count_terms(df, ["source", "term"], held_rows=held).collect():
            found[0][r.source, r.term] += r.n
            found[1][r.source, r.term] += r.docs
        assert found == expected


def test_given_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    assert sorted(map(tuple, source_divergence(docs).collect())) == plain(rows, 10, 10)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0
