"""Near copies against a comparison of all pairs."""

import random
import re

from corpus_pipeline import keep_one_of_similar
from wardflow.llm.similar import similar_documents

KIND = "doc_id long, text string, node string, n int"


def shingle_set(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size=3, percent=90):
    sets, parent = [shingle_set(text, size) for _, text, *_ in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    ids = {}
    for i, (doc_id, *_) in enumerate(rows):
        ids.setdefault(root(i), []).append(doc_id)
    smallest = {k: min((x for x in v if x is not None), default=None) for k, v in ids.items()}
    return [(rows[i][0], len(sets[i]), smallest[root(i)]) for i in range(len(rows))]


def key(row):
    return tuple((x is None, x) for x in row)


def check(spark, rows, **how):
    got = similar_documents(spark.createDataFrame(rows, KIND), **how).collect()
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows, **how), key=key)


def test_chains_copies_and_odd_rows(spark):
    rng = random.Random(1)
    rows = []
    for group in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([12, 60, 300]))]
        for _ in range(8):  # each differs a little from the one before
            rows.append((len(rows), " ".join(words), "x", 1))
            words = list(words)
            words[rng.randrange(len(words))] = f"new{group}"
    rows += [(900, None, None, None), (901, "", "x", 1), (902, " \n\t", "x", 1), (903, "One two", "x", 1), (904, "one  TWO", "x", 1),
             (905, "one", "x", 1), (3, rows[3][1], "x", 1), (None, rows[20][1], "x", 1), (906, "É b c d", "x", 1), (907, "é b c d", "x", 1),
             (908, "word " * 30000, "x", 1), (909, "word " * 40000, "x", 1)]
    check(spark, rows)


def test_many_near_copies_of_one_text(spark):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(120)] = f"x{rng.randrange(50)}"
        rows.append((i, " ".join(words), "x", 1))
    check(spark, rows)


def test_corpus_keeps_one_of_copies_with_some_new_text(spark):
    base = [f"w{i}" for i in range(104)]
    texts = [base, base + [f"new{i}" for i in range(18)], base + [f"more{i}" for i in range(40)]]
    shared = [len(shingle_set(" ".join(base), 5)) / len(shingle_set(" ".join(t), 5)) for t in texts]
    assert 0.84 < shared[1] < 0.86 and shared[2] < 0.8
    rows = [(i, " ".join(t), "x", 1) for i, t in enumerate(texts)]
    kept = keep_one_of_similar(spark, spark.createDataFrame(rows, KIND), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_other_sizes_and_shares(spark):
    rng = random.Random(3)
    rows = []
    for group in range(30):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([7, 8, 9, 12, 60, 200]))]
        for _ in range(5):
            rows.append((len(rows), " ".join(words), "x", 1))
            words = words + [f"new{rng.randrange(9)}" for _ in range(rng.randrange(len(words) // 4 + 1))]
    check(spark, rows, size=5, percent=80)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], KIND)).collect() == []
