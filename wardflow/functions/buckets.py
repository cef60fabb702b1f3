"""Receivable aging buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Upper bounds (inclusive) of the aging buckets, in days.
AGING_EDGES: tuple[int, ...] = (30, 60, 90, 120)


def bucket_labels(edges: Sequence[int] = AGING_EDGES) -> list[str]:
    """``['0-30', '31-60', '61-90', '91-120', '121+']`` for the default edges."""
    labels, lo = [], 0
    for hi in edges:
        labels.append(f"{lo}-{hi}")
        lo = hi + 1
    labels.append(f"{lo}+")
    return labels


def aging_bucket(age: Column | str, edges: Sequence[int] = AGING_EDGES) -> Column:
    """Age in days to its bucket label; NULL or negative age gives NULL."""
    labels = bucket_labels(edges)
    if isinstance(age, str):
        q, lo, whens = f"`{age}`", 0, []
        for hi, label in zip(edges, labels):
            whens.append(f"WHEN {q} BETWEEN {lo} AND {hi} THEN '{label}'")
            lo = hi + 1
        whens.append(f"WHEN {q} > {edges[-1]} THEN '{labels[-1]}'")
        return F.expr(f"CASE {' '.join(whens)} END")
    out, lo = None, 0
    for hi, label in zip(edges, labels):
        test = age.between(lo, hi)
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
        lo = hi + 1
    return out.when(age > edges[-1], F.lit(labels[-1]))
