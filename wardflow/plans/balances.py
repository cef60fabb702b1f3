"""What becomes of open balances: whose they are, to the cent, and how soon they clear."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import aging_bucket
from wardflow.plans.receivables import (
    AGING_BUCKET_SQL, ATTRIBUTION_SQL, MONEY, SHARED_PROVIDERS, aging_rollforward, attribute_practice, month_ends, open_at,
)

#: Width of the calendar bins in which balances meet practice assignments.
BIN_DAYS = 32


def practice_balance_split(
    ar: DataFrame, departments: DataFrame, providers: DataFrame, bridge: DataFrame, lookups: DataFrame,
    shared_providers: Sequence[str] = SHARED_PROVIDERS, bin_days: int | None = BIN_DAYS,
) -> DataFrame:
    """Open balances per practice, each split evenly among the practices it is attributed to.

    Attribution repeats a balance for every assignment that counts; here a
    balance is shared instead, so practice totals add up to the receivables.
    Cents that cannot be split go to the smallest practice ids, no practice
    (NULL) last.

    Equal balances are counted first and keep their partitioning through the
    attribution, so finding their practices takes no second shuffle while the
    dimensions are small enough to broadcast.
    """
    keys = ["snapshot_date", "provider_id", "department_id", "post_date", "amount"]
    equal = ar.where("amount > 0").groupBy(*keys).agg(F.count(F.lit(1)).alias("ar_rows"))
    attributed = attribute_practice(equal, departments, providers, bridge, lookups, shared_providers, bin_days)
    owners = attributed.groupBy(*keys, "ar_rows").agg(
        F.array_sort(F.collect_set("practice_id")).alias("practices"), F.max(F.col("practice_id").isNull()).alias("none")
    )
    nobody = F.array(F.lit(None).cast("bigint"))
    owners = owners.withColumn("practices", F.when(F.col("none"), F.concat("practices", nobody)).otherwise(F.col("practices")))
    owners = owners.withColumns({"cents": (F.col("amount") * 100).cast("bigint"), "n": F.size("practices").cast("bigint")})
    shares = owners.select("snapshot_date", "ar_rows", "cents", "n", F.posexplode("practices").alias("at", "practice_id"))
    cents = (F.expr("cents div n") + F.when(F.col("at") < F.col("cents") % F.col("n"), 1).otherwise(0)) * F.col("ar_rows")
    money = lambda c: (F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,0)") / 100).cast(MONEY)
    return shares.withColumn("share", cents).groupBy("snapshot_date", "practice_id").agg(
        money(F.col("share")).alias("balance"), money(F.when(F.col("n") > 1, F.col("share"))).alias("shared_balance"),
        F.sum("ar_rows").alias("ar_rows"),
    )


def clearing_chances(moves: dict[tuple[str, str], int], months: int = 3) -> dict[str, tuple[float, float, float | None]]:
    """Per bucket: the chance to be clear after one month and after ``months``, and the expected months until then.

    ``moves`` counts transactions by ``(from, to)``; ``none`` and buckets without
    moves are never left.  The expected time is None unless clearing is certain.
    """
    states = sorted({s for move in moves for s in move} | {"none"})
    at = {s: i for i, s in enumerate(states)}
    chance = np.zeros((len(states), len(states)))
    for (a, b), n in moves.items():
        chance[at[a], at[b]] = n
    left = chance.sum(axis=1)
    chance[left == 0, left == 0] = 1
    chance /= chance.sum(axis=1, keepdims=True)
    reached = np.linalg.matrix_power((chance > 0) + np.eye(len(states)), len(states)) > 0
    clear = at["none"]
    certain = ~(reached & ~reached[:, clear]).any(axis=1)  # no way to a place without a way out
    moving = certain & (np.arange(len(states)) != clear)
    time = np.full(len(states), np.nan)
    inner = chance[np.ix_(moving, moving)]
    time[moving] = np.linalg.solve(np.eye(len(inner)) - inner, np.ones(len(inner)))
    later = np.linalg.matrix_power(chance, months)[:, clear]
    return {
        s: (float(chance[i, clear]), float(later[i]), float(time[i]) if moving[i] else None)
        for s, i in at.items() if s in {a for a, _ in moves}
    }


def collection_outlook(ar: DataFrame, held_out: int = 3) -> DataFrame:
    """How likely and how soon open balances of each aging bucket clear.

    Monthly moves between buckets are taken as a Markov chain that ends where a
    transaction is no longer open.  The last ``held_out`` month ends teach nothing;
    they show how many transactions really cleared.  The driver reads one count per
    pair of buckets.
    """
    ends = month_ends(ar).select("snapshot_date", "later")
    flows = aging_rollforward(ar).join(F.broadcast(ends), "snapshot_date").where(
        (F.col("from_bucket") != "none") & (F.col("later") >= held_out)
    )
    counts = flows.groupBy("from_bucket", "to_bucket").agg(F.sum("txns").alias("txns")).collect()
    moves = {(r["from_bucket"], r["to_bucket"]): r["txns"] for r in counts}
    found = clearing_chances(moves, held_out)
    rows = [(b, sum(n for (a, _), n in moves.items() if a == b), *found[b]) for b in found]
    names = f"from_bucket string, txns bigint, cleared_1 double, cleared_{held_out} double, months_to_clear double"
    learned = ar.sparkSession.createDataFrame(rows, names)

    # open transactions of the last month ends, each with its place and how long it stayed
    recent = open_at(ar, ends.where(F.col("later") <= held_out))
    bucket = F.coalesce(aging_bucket(F.col("x.age_days")), F.lit("unknown"))
    seen = recent.groupBy("txn_id").agg(
        F.max(F.when(F.col("later") == held_out, bucket)).alias("was"), F.count(F.when(F.col("later") < held_out, 1)).alias("stayed"),
        F.max(F.when(F.col("later") == 0, bucket)).alias("is"), F.max(F.when(F.col("later") == 0, F.col("x.amount"))).alias("amount"),
    )
    sides = seen.select(F.inline(F.array(
        F.struct(F.col("was").alias("bucket"), (F.col("stayed") < held_out).cast("int").alias("cleared"), F.lit(None).cast(MONEY).alias("amount")),
        F.struct(F.col("is").alias("bucket"), F.lit(None).cast("int").alias("cleared"), F.col("amount").alias("amount")),
    ))).groupBy("bucket").agg(F.avg("cleared").alias("actual"), F.sum("amount").cast(MONEY).alias("amount"))
    later, balance = F.col(f"cleared_{held_out}"), F.coalesce("amount", F.lit(0)).cast(MONEY)
    return learned.join(sides, F.col("from_bucket") == F.col("bucket"), "left").select(
        "from_bucket", "txns", "cleared_1", later, "months_to_clear", balance.alias("open_balance"),
        (balance.cast("double") * later).alias(f"expected_{held_out}"), F.col("actual").alias(f"actual_{held_out}"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the source tables.

AR_PRACTICE_BALANCE_SPLIT_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS row_id FROM ar_snapshots WHERE amount > 0),
owner AS (SELECT DISTINCT row_id, snapshot_date, amount, practice_id FROM ({ATTRIBUTION_SQL.format(source='numbered')})),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY row_id) AS n, CAST(amount * 100 AS BIGINT) AS cents,
         row_number() OVER (PARTITION BY row_id ORDER BY practice_id NULLS LAST) AS place FROM owner),
shared AS (SELECT *, cents // n + CASE WHEN place <= cents % n THEN 1 ELSE 0 END AS share FROM ranked)
SELECT snapshot_date, practice_id, CAST(CAST(sum(share) AS DECIMAL(20,2)) / 100 AS DECIMAL(18,2)) AS balance,
       CAST(CAST(coalesce(sum(share) FILTER (WHERE n > 1), 0) AS DECIMAL(20,2)) / 100 AS DECIMAL(18,2)) AS shared_balance, count(*) AS ar_rows
FROM shared GROUP BY 1, 2
"""

AR_COLLECTION_OUTLOOK_SQL = f"""
WITH RECURSIVE ends AS (
  SELECT d, row_number() OVER (ORDER BY d DESC) - 1 AS later
  FROM (SELECT max(snapshot_date) AS d FROM ar_snapshots GROUP BY date_trunc('month', snapshot_date))),
open AS (
  SELECT later, txn_id, amount, coalesce({AGING_BUCKET_SQL}, 'unknown') AS bucket
  FROM ar_snapshots JOIN ends ON snapshot_date = d
  QUALIFY row_number() OVER (PARTITION BY d, txn_id ORDER BY loaded_ts DESC, amount DESC NULLS LAST, age_days DESC NULLS LAST) = 1),
held AS (SELECT * FROM open WHERE amount > 0),
moves AS (
  SELECT a.bucket AS f, coalesce(b.bucket, 'none') AS t, count(*) AS n
  FROM held a LEFT JOIN held b ON a.txn_id = b.txn_id AND b.later = a.later - 1
  WHERE a.later > 3 GROUP BY 1, 2),
chance AS (SELECT f, t, n / sum(n) OVER (PARTITION BY f) AS p FROM moves),
whole AS (SELECT * FROM chance UNION ALL
  SELECT DISTINCT t, t, 1.0 FROM moves WHERE t NOT IN (SELECT f FROM moves)),
walk AS (
  SELECT f AS start, f AS here, 1.0::DOUBLE AS p, 0 AS month FROM (SELECT DISTINCT f FROM moves)
  UNION ALL
  SELECT start, t, sum(w.p * whole.p), month + 1 FROM walk w JOIN whole ON here = f WHERE month < 400 GROUP BY start, t, month),
clear AS (
  SELECT start, max(p) FILTER (WHERE month = 1 AND here = 'none') AS one, max(p) FILTER (WHERE month = 3 AND here = 'none') AS three,
         sum(p) FILTER (WHERE here <> 'none') AS months, coalesce(sum(p) FILTER (WHERE here <> 'none' AND month = 400), 0) AS stuck
  FROM walk GROUP BY start),
actual AS (
  SELECT bucket, avg(CASE WHEN stayed < 3 THEN 1 ELSE 0 END) AS share
  FROM (SELECT a.bucket, a.txn_id, count(b.txn_id) AS stayed FROM held a LEFT JOIN held b ON a.txn_id = b.txn_id AND b.later < 3
        WHERE a.later = 3 GROUP BY 1, 2) GROUP BY 1)
SELECT f AS from_bucket, CAST(sum(n) AS BIGINT) AS txns, coalesce(any_value(one), 0) AS cleared_1, coalesce(any_value(three), 0) AS cleared_3,
       CASE WHEN any_value(stuck) < 1e-9 THEN any_value(months) END AS months_to_clear,
       CAST(coalesce((SELECT sum(amount) FROM held WHERE later = 0 AND bucket = f), 0) AS DECIMAL(18,2)) AS open_balance,
       coalesce((SELECT sum(amount) FROM held WHERE later = 0 AND bucket = f), 0)::DOUBLE * coalesce(any_value(three), 0) AS expected_3,
       any_value(share) AS actual_3
FROM moves JOIN clear ON f = start LEFT JOIN actual ON bucket = f GROUP BY f
"""
