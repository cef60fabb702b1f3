"""The nightly load: receivables, denials and bed census of one day, reconciled with their sources."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import runtime
from wardflow.functions.dates import DateLike
from wardflow.jobs import census, denials, receivables
from wardflow.plans.census import CENSUS_SOURCE, room_census_day_sql
from wardflow.plans.receivables import AR_AGING_METRICS_SQL, AR_WINDOW_SQL, SHARED_PROVIDERS, in_window
from wardflow.sources.tables import Tables


def _side(load: str, side: str, rows: DataFrame, amount: str | None) -> DataFrame:
    """Row count and total of one side of a load, as one row."""
    total = F.coalesce(F.sum(amount), F.lit(0)) if amount else F.lit(None)
    return rows.agg(F.count(F.lit(1)).alias(f"{side}_rows"), total.cast("decimal(18,2)").alias(f"{side}_total")).withColumn(
        "load_name", F.lit(load)
    )


def warehouse_nightly_load(
    spark: SparkSession, tables_dir: str, as_of: DateLike = dt.date(2024, 6, 15), lookback_months: int = 1,
    source_id: int = CENSUS_SOURCE, shared_providers: Sequence[str] = SHARED_PROVIDERS, target_dir: str | None = None,
) -> DataFrame:
    """Loads the three tables in ``target_dir`` (a new run folder by default) and compares each with its source.

    Each load is guarded on its own: if one fails, its table stays as it was and
    the loads before it remain.  The receivables differ by what overlapping
    practice assignments add.
    """
    folder = target_dir or runtime.run_folder(spark, "nightly")
    now, t = runtime.run_timestamp(), Tables(spark, tables_dir)
    metrics, facts, beds = (f"{folder}/{name}" for name in ("metric_values", "denials", "census_history"))
    receivables.ar_aging_metrics(spark, tables_dir, as_of, lookback_months, now, metrics, shared_providers)
    denials.denials_fact(spark, tables_dir, now, facts)
    census.room_census_day(spark, tables_dir, as_of, source_id, now, beds)

    loads = [
        ("ar_aging_metrics", in_window(t["ar_snapshots"], as_of, lookback_months), "amount",
         receivables.metric_table(spark, metrics).read(), "metric_value"),
        ("denials_fact", t["denial_lines"], "denied_amount", denials.denials_table(spark, facts).read(), "denied_amount"),
        ("room_census_day", t["rooms"].where(F.col("source_id") == source_id), None, census.history_table(spark, beds).read(), None),
    ]
    sources, targets = (
        [_side(name, "source", rows, amount) for name, rows, amount, _, _ in loads],
        [_side(name, "target", rows, amount) for name, _, _, rows, amount in loads],
    )
    compared = [a.join(b, "load_name") for a, b in zip(sources, targets, strict=True)]
    return compared[0].unionByName(compared[1]).unionByName(compared[2]).select(
        "load_name", "source_rows", "target_rows", "source_total", "target_total",
        (F.col("target_total") - F.col("source_total")).cast("decimal(18,2)").alias("difference"),
    )


WAREHOUSE_NIGHTLY_LOAD_SQL = f"""
WITH m AS ({AR_AGING_METRICS_SQL}), w AS {AR_WINDOW_SQL}, c AS ({room_census_day_sql("2024-06-15")}),
x AS (
  SELECT 'ar_aging_metrics' AS load_name, (SELECT count(*) FROM w) AS source_rows, (SELECT count(*) FROM m) AS target_rows,
         (SELECT coalesce(sum(amount), 0) FROM w) AS source_total, (SELECT coalesce(sum(metric_value), 0) FROM m) AS target_total
  UNION ALL
  SELECT 'denials_fact', count(*), count(*), coalesce(sum(denied_amount), 0), coalesce(sum(denied_amount), 0) FROM denial_lines
  UNION ALL
  SELECT 'room_census_day', (SELECT count(*) FROM rooms WHERE source_id = 3), (SELECT count(*) FROM c), NULL, NULL)
SELECT load_name, source_rows, target_rows, CAST(source_total AS DECIMAL(18,2)) AS source_total,
       CAST(target_total AS DECIMAL(18,2)) AS target_total, CAST(target_total - source_total AS DECIMAL(18,2)) AS difference
FROM x
"""
