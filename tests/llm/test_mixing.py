"""The mix follows its draws, and draws from large populations follow the exact law."""

from collections import Counter

import numpy as np
import pytest

from wardflow.llm import draws, mixing

DOCS = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "word " * (i * 37 % 90), f"s{i * i % 4}") for i in range(400)] + [(400, "long " * 5000, "s0"), (401, None, None)]
    return spark.createDataFrame(rows, DOCS)


def taken(docs, **plan):
    return {r.doc_id: r for r in mixing.plan_mix(docs, block_words=64, **plan).select("doc_id", "source", "mix.*").collect()}


def test_words_taken_follow_the_splitting_tree(docs, monkeypatch):
    before = taken(docs)
    split = draws.split_table
    monkeypatch.setattr(draws, "split_table", lambda rng, rows, columns: [r[::-1] for r in split(rng, rows, columns)])
    after = taken(docs)
    assert {i: r.taken for i, r in before.items()} != {i: r.taken for i, r in after.items()}
    for rows in (before, after, taken(docs, seed=5)):
        for source in ("s0", "s1", None):
            own = [r for r in rows.values() if r.source == source]
            assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        assert all(r.taken <= 3 * r["size"] for r in rows.values())


def test_shards_take_what_the_tree_gives_them(docs):
    words = Counter()
    for r in taken(docs, shards=4).values():
        assert r.taken == sum(d.words for d in r.draws)
        for d in r.draws:
            words[d.shard] += d.words
    total = sum(words.values())
    assert set(words) == set(range(4)) and all(abs(n - total / 4) < 0.2 * total / 4 + 5000 for n in words.values())


def test_whole_documents_come_near_the_targets(docs):
    mixed = Counter(r.source for r in mixing.mix_documents(docs, block_words=64).collect())
    assert mixed["s0"] > 0 and mixed["s1"] > 0


def test_large_populations_are_drawn_by_the_exact_law(monkeypatch):
    rng = np.random.default_rng(3)
    usual = np.bincount([int(x) for x in rng.hypergeometric(30, 50, 20, 40_000)], minlength=21)
    monkeypatch.setattr(draws, "EXACT", 0)
    own = np.bincount([draws.hypergeometric(rng, 30, 50, 20) for _ in range(40_000)], minlength=21)
    assert np.abs(usual - own).max() < 500
    assert {draws.hypergeometric(rng, 5, 0, 3), draws.hypergeometric(rng, 5, 7, 12)} == {3, 5}
    assert draws.hypergeometric(rng, 0, 9, 4) == draws.hypergeometric(rng, 9, 9, 0) == 0
