"""Hard negatives against all products, and the bounds that spare most of them."""

import numpy as np
import pytest

from wardflow.llm import negatives

VECTORS = "vec_id bigint, label int, vector array<double>, score string"


def plain(rows, anchors, positives, count, low, high):
    out = []
    rows = {(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v)}
    dot = lambda a, b: int(sum(x * y for x, y in zip(a, b, strict=False)))
    for anchor, label, vector in {r for r in rows if r[0] in anchors}:
        ranked = sorted((-dot(vector, v), i, other) for i, other, v in rows if i != anchor)
        for ps, p, _ in [r for r in ranked if r[2] == label][:positives]:
            fit = [(i, -s) for s, i, other in ranked if other != label and low * -ps <= 100 * -s <= high * -ps]
            out += [(anchor, p, n + 1, i, -ps, s) for n, (i, s) in enumerate(fit[:count])]
    return sorted(out)


def made_up_vectors(n, size, seed=2):
    """Vectors around a few centres, with ties and copies."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size)) * 40
    found = np.floor(centres[rng.integers(0, 6, n)] + rng.normal(size=(n, size)) * rng.choice([2, 20, 60], (n, 1)))
    found[::9] = found[3]
    return [(i, int(rng.integers(0, 4)), found[i].tolist()) for i in range(n)]


@pytest.mark.parametrize("block_values", [1 << 21, 700])
def test_equals_all_products(spark, block_values):
    rows = made_up_vectors(240, 11)
    rows += [(300, None, [1.0] * 11), (301, 1, None), (302, 1, [0.0] * 11), (303, 2, [5.0, -3.0]), (304, 9, [7.0] * 11), (305, 1, []), rows[0]]
    df = spark.createDataFrame([(*r, "x") for r in rows], VECTORS)
    found = negatives.hard_negatives(df, df.where("vec_id % 12 = 0 or vec_id > 299"), block_values=block_values)
    anchors = {i for i, _, _ in rows if i % 12 == 0 or i > 299}
    expected = plain(rows, anchors, 5, 3, 50, 95)
    assert len(expected) > 50
    assert sorted(map(tuple, found.collect())) == expected


def test_nothing_to_find(spark):
    empty = spark.createDataFrame([], VECTORS)
    one = spark.createDataFrame([(1, 1, [1.0], "x"), (2, 1, [1.0], "x")], VECTORS)
    assert negatives.hard_negatives(empty, empty).count() == 0
    assert negatives.hard_negatives(one, empty).count() == 0
    assert negatives.hard_negatives(one, one).count() == 0  # no other label


@pytest.mark.parametrize("segments", [1, 3, 8, 40])
def test_bounds_hold(segments):
    rows = np.array([v for _, _, v in made_up_vectors(60, 24)])
    mean, spread = negatives.summary(rows, segments)
    exact, middle, reach = rows @ rows.T, mean @ mean.T, spread @ spread.T + 1e-6
    assert (middle - reach <= exact).all() and (exact <= middle + reach).all()


def test_most_vectors_of_other_groups_are_ruled_out():
    rng = np.random.default_rng(4)
    slow = np.cumsum(rng.normal(size=(4000, 64)), axis=1)  # neighbouring components are alike
    vectors = np.floor(256 * slow / np.linalg.norm(slow, axis=1)[:, None])
    ids, labels = np.arange(4000), rng.integers(0, 2, 4000)
    asked = negatives.Asked(ids[:20], labels[:20], vectors[:20], np.full((20, 1), -np.inf), np.full((20, 1), np.inf))
    rows, scored = negatives.best_in_ranges(asked, ids, labels, vectors, 5, True)
    assert len(rows) == 100
    assert scored < 0.4 * 20 * 4000
