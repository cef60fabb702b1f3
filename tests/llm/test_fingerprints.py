"""SimHash fingerprints and their links against a plain computation over all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from wardflow.llm import fingerprints as fp

DOCS = "doc_id bigint, text string, component_id string"


def plain_simhash(text, size=4):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=4):
    """The smallest id that links reach from each of the (id, fingerprint) rows."""
    ids = list(range(len(prints)))
    for _ in prints:
        for i, (_, x) in enumerate(prints):
            for j, (_, y) in enumerate(prints):
                if (x ^ y).bit_count() <= distance:
                    ids[i] = ids[j] = min(ids[i], ids[j])
    low = {}
    for part, (doc, _) in zip(ids, prints, strict=True):
        low[part] = min(low.get(part, doc), doc)
    return [low[part] for part in ids]


@pytest.mark.parametrize("text", [
    None, "", " \t\n", "one", "One TWO three", "a b c d", "a b c d e f g", "É é\xa0x \x0b y z", "a b c d " * 50,
])
def test_simhash_is_the_majority_of_all_runs(text):
    assert fp.simhash(text) == plain_simhash(text)


def test_long_text_in_pieces(monkeypatch):
    text = " ".join(random.Random(1).choice(["left", "right", "Up", "down"]) for _ in range(400))
    whole = fp.simhash(text)
    for piece in (1, 7, 64):
        monkeypatch.setattr(fp, "PIECE_BYTES", piece)
        assert fp.simhash(text) == whole == plain_simhash(text)


def test_hash_is_that_of_spark(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("a b c d"))).first()[0] % 2**64 == fp.simhash("a b c d")


@pytest.mark.parametrize(("distance", "segments", "crowd"), [(4, 3, 2048), (4, 2, 2048), (4, 3, 2), (3, 3, 1), (1, 2, 0)])
def test_links_connect_all_close_fingerprints_and_no_others(spark, distance, segments, crowd):
    rng = random.Random(distance * 10 + crowd)
    values = {0, 2**64 - 1, 1 << 63}
    for _ in range(12):  # chains of values a few bits apart
        x = rng.getrandbits(64)
        for _ in range(6):
            values.add(x)
            for b in rng.sample(range(64), rng.randint(1, 6)):
                x ^= 1 << b
    prints = sorted((v - 2**64 if v >= 2**63 else v, v) for v in values)
    nodes = spark.createDataFrame([(v,) for v, _ in prints], "fingerprint bigint")
    links = [tuple(r) for r in fp.near_links(nodes, distance, segments, crowd).collect()]
    if crowd == 2048:
        assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in links)
    parts = {v: v for v, _ in prints}
    for _ in parts:
        for a, b in links:
            parts[a] = parts[b] = min(parts[a], parts[b])
    assert [parts[v] for v, _ in prints] == plain_components(prints, distance)


def test_documents_and_their_groups(spark):
    rng = random.Random(5)
    base = [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(99)) for _ in range(300)]
    near = [*base[:150], "changed", *base[151:]]
    rows = [
        (9, " ".join(base), "x"), (4, " ".join(near), None), (4, " ".join(near), None), (7, " ".join(base).upper(), "x"),
        (2, None, "x"), (3, "", "x"), (11, " \n ", "x"), (5, "other words altogether", "x"), (None, "no id here", "x"),
    ]
    found = fp.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints = [(d if d is not None else 10**6, plain_simhash(t)) for d, t, _ in rows]
    expected = [(d, p - 2**64 if p >= 2**63 else p, None if d is None else c) for (d, _, _), (_, p), c in zip(rows, prints, plain_components(prints), strict=True)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert {r.component_id for r in found if r.doc_id in (4, 7, 9)} == {4}


def test_no_documents(spark):
    assert fp.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
