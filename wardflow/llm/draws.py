"""Random tables of counts with exact row and column sums, and small tables in queries."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: numpy draws exactly below this population.
EXACT = 10**9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` balls, taken without putting back, are good ones."""
    total = good + bad
    if total < EXACT:
        return int(rng.hypergeometric(good, bad, drawn)) if drawn else 0
    # chances relative to the most likely count, over all counts whose chance a float can add to 1
    share = good / total
    reach = 12 + int(12 * math.sqrt(drawn * share * (1 - share)))
    likely = (drawn + 1) * (good + 1) // (total + 2)
    counts = np.arange(max(0, drawn - bad, likely - reach), min(good, drawn, likely + reach) + 1)
    less, more = counts[:-1].astype(float), counts[1:].astype(float)
    steps = np.log(good - less) + np.log(drawn - less) - np.log(more) - np.log(bad - drawn + more)
    chance = np.concatenate([[0.0], np.cumsum(steps)])
    upto = np.cumsum(np.exp(chance - chance.max()))
    return int(counts[np.searchsorted(upto, rng.random() * upto[-1], "right")])


def draw_colours(rng: np.random.Generator, colours: list[int], drawn: int) -> list[int]:
    """Multivariate hypergeometric draw: how many of each colour are among ``drawn`` balls."""
    left, out = sum(colours), []
    for n in colours:
        left -= n
        out.append(hypergeometric(rng, n, left, drawn))
        drawn -= out[-1]
    return out


def split_table(rng: np.random.Generator, rows: list[int], columns: list[int]) -> list[list[int]]:
    """A random table with the given row and column sums (which have equal totals).

    The columns are halved again and again; each time one multivariate
    hypergeometric draw says how much of every row goes to the left half.
    """
    if len(columns) <= 1:
        return [[n] * len(columns) for n in rows]
    half = len(columns) // 2
    left = draw_colours(rng, rows, sum(columns[:half]))
    right = [n - x for n, x in zip(rows, left, strict=True)]
    return [a + b for a, b in zip(split_table(rng, left, columns[:half]), split_table(rng, right, columns[half:]), strict=True)]


def even_parts(total: int, parts: int) -> list[int]:
    """Whole numbers that add up to ``total`` and differ by one at most."""
    return [total // parts + (i < total % parts) for i in range(parts)]


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of a few rows that the driver holds, as a constant of the query."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.explode(parsed).alias("row")).select("row.*")
