"""AR jobs over a tables folder: ``job(spark, tables_dir, **run_parameters)``.

Each job reads the source tables it needs, runs one plan of
:mod:`wardflow.plans.receivables` and returns the result as a lazy DataFrame.
Loading jobs also publish into their target table with a guarded load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import runtime, schemas
from wardflow.functions import lookback_start
from wardflow.functions.dates import DateLike, ts_literal
from wardflow.plans import balances
from wardflow.plans import receivables as plan
from wardflow.sinks.tables import ParquetTable
from wardflow.sources.tables import Tables

AS_OF = dt.date(2024, 6, 15)
SNAPSHOT = dt.date(2024, 6, 30)


def _inputs(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t["ar_snapshots"], t["departments"], t["providers"], t["provider_practices"], t["code_lookups"]


def metric_table(spark: SparkSession, path: str) -> ParquetTable:
    """The shared metric table, partitioned by metric and month."""
    return ParquetTable(spark, path, schemas.METRIC_VALUES, partition_by=("metric_id", "metric_date"))


def load_ar_aging(
    table: ParquetTable, rows: DataFrame, as_of: DateLike, lookback_months: int = 1,
    metric_id: int = plan.AR_METRIC_ID,
) -> None:
    """Replaces the metric's rows dated on or after the window start, then appends ``rows``.

    The delete has no upper bound: later months of the metric are cleared
    too.  Rows with a NULL date are never in scope.
    """
    begin = lookback_start(as_of, lookback_months)

    def in_scope(p: dict) -> bool:
        return p["metric_id"] == metric_id and p["metric_date"] is not None and p["metric_date"] >= begin

    table.load(rows, drop=in_scope)


def ar_aging_metrics(
    spark: SparkSession, tables_dir: str, as_of: DateLike = AS_OF, lookback_months: int = 1,
    run_ts: dt.datetime | None = None, target: str | None = None,
    shared_providers: Sequence[str] = plan.SHARED_PROVIDERS,
) -> DataFrame:
    """Metric-11 rows of positive AR in the trailing window.

    With ``target`` the rows are also loaded into that metric table,
    replacing the window; otherwise only the rows are returned.
    """
    ar, dep, prov, bridge, lookups = _inputs(spark, tables_dir)
    rows = plan.ar_aging_metrics(
        ar, dep, prov, bridge, lookups, as_of, runtime.run_timestamp(run_ts), lookback_months,
        shared_providers=shared_providers,
    )
    if target is not None:
        load_ar_aging(metric_table(spark, target), rows, as_of, lookback_months)
    return rows


def ar_metric_window_reload(
    spark: SparkSession, tables_dir: str,
    runs: tuple[DateLike, ...] = (dt.date(2024, 5, 20), dt.date(2024, 6, 15), dt.date(2024, 6, 15)),
    lookback_months: int = 1, target: str | None = None,
) -> DataFrame:
    """Metric table after loading the aging metric for each ``as_of`` in turn."""
    table = metric_table(spark, target or f"{runtime.run_folder(spark, 'metric_values')}/metric_values")
    for as_of in runs:
        ar_aging_metrics(spark, tables_dir, as_of, lookback_months, target=table.path)
    return table.read()


def metric_months(spark: SparkSession, target: str, metric_id: int = plan.AR_METRIC_ID) -> DataFrame:
    """Rows and balance of every month in the metric table; a load that was killed halfway is undone first."""
    rows = metric_table(spark, target).read().where(F.col("metric_id") == metric_id)
    return rows.groupBy("metric_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("metric_value").cast(plan.MONEY).alias("balance")
    )


def ar_metric_catch_up(
    spark: SparkSession, tables_dir: str, target: str, delivered_before: dt.datetime | None = None,
    run_ts: dt.datetime | None = None, shared_providers: Sequence[str] = plan.SHARED_PROVIDERS,
) -> DataFrame:
    """Brings the aging metric of all months up to date, rewriting only months whose snapshots changed.

    Late, restated and repeated rows change a month; months without any keep their
    rows as they are.  ``delivered_before`` leaves out rows loaded since.  The source rows
    behind each month are noted in a table beside ``target``.  It is written last, so a
    load that ends early is repeated by the next.  Changed departments, providers or
    practices do not count as changes; reload months after those with
    :func:`ar_aging_metrics`.

    Returns one row per month with ``source_rows`` and the ``load_number`` that last wrote it.
    """
    ar, dep, prov, bridge, lookups = _inputs(spark, tables_dir)
    if delivered_before is not None:
        ar = ar.where(F.col("loaded_ts") < ts_literal(delivered_before))
    noted = ParquetTable(spark, f"{target.rstrip('/')}_months", schemas.METRIC_MONTHS)
    before = noted.read().select(*[F.col(c).alias(f"old_{c}") for c in noted.columns])
    months = plan.month_fingerprints(ar).join(before, F.col("metric_date") == F.col("old_metric_date"), "full")
    same = (F.col("source_rows") == F.col("old_source_rows")) & (F.col("fingerprint") == F.col("old_fingerprint"))
    # one row per month
    listed = months.select(
        F.coalesce("metric_date", "old_metric_date").alias("metric_date"), F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("fingerprint", F.lit(0)).alias("fingerprint"), F.coalesce("old_load_number", F.lit(0)).alias("load_number"),
        F.coalesce(same, F.lit(False)).alias("same"),
    ).collect()
    number = 1 + max((r["load_number"] for r in listed), default=0)
    changed = {r["metric_date"] for r in listed if not r["same"]}
    if changed:
        owed = plan.of_months(ar, sorted(changed)).where("amount > 0")
        rows = plan.balance_metrics(owed, dep, prov, bridge, lookups, runtime.run_timestamp(run_ts), shared_providers=shared_providers)
        metric_table(spark, target).load(
            rows, drop=lambda p: p["metric_id"] == plan.AR_METRIC_ID and p["metric_date"] in changed
        )
        now = [(*r[:3], r["load_number"] if r["same"] else number) for r in listed]
        noted.full_refresh(spark.createDataFrame(now, noted.schema))
    return noted.read().drop("fingerprint")


def ar_practice_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    ar, dep, prov, bridge, lookups = _inputs(spark, tables_dir)
    return plan.ar_practice_attribution(ar, dep, prov, bridge, lookups)


def ar_unattributed_balances(spark: SparkSession, tables_dir: str, as_of: DateLike = AS_OF) -> DataFrame:
    ar, dep, prov, bridge, lookups = _inputs(spark, tables_dir)
    return plan.unattributed_balances(ar, dep, prov, bridge, lookups, as_of)


def ar_practice_fanout_audit(spark: SparkSession, tables_dir: str, as_of: DateLike = AS_OF) -> DataFrame:
    ar, dep, prov, bridge, _ = _inputs(spark, tables_dir)
    return plan.practice_fanout_audit(ar, dep, prov, bridge, as_of)


def ar_age_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.age_buckets(Tables(spark, tables_dir)["ar_snapshots"])


def ar_aging_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.aging_trend_monthly(Tables(spark, tables_dir)["ar_snapshots"])


def ar_balance_by_payer_bucket(spark: SparkSession, tables_dir: str, snapshot: DateLike = SNAPSHOT) -> DataFrame:
    return plan.balance_by_payer_bucket(Tables(spark, tables_dir)["ar_snapshots"], snapshot)


def ar_credit_balances(spark: SparkSession, tables_dir: str, snapshot: DateLike = SNAPSHOT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.credit_balances(t["ar_snapshots"], t["providers"], snapshot)


def ar_snapshot_day_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.snapshot_day_keys(Tables(spark, tables_dir)["ar_snapshots"])


def approx_top_payers_by_ar(spark: SparkSession, tables_dir: str, min_share: float = 0.02) -> DataFrame:
    return plan.top_payers_by_rows(Tables(spark, tables_dir)["ar_snapshots"], min_share)


def ar_days_outstanding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days in receivables per facility and month end."""
    t = Tables(spark, tables_dir)
    return plan.days_outstanding(t["ar_snapshots"], t["charge_lines"], t["departments"])


def ar_aging_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances by aging bucket at one month end and the next."""
    return plan.aging_rollforward(Tables(spark, tables_dir)["ar_snapshots"])


def practice_scorecard_monthly(
    spark: SparkSession, tables_dir: str, shared_providers: Sequence[str] = plan.SHARED_PROVIDERS
) -> DataFrame:
    """Receivables, charges and denials of every practice, by month."""
    t = Tables(spark, tables_dir)
    return plan.practice_scorecard(*_inputs(spark, tables_dir), t["charge_lines"], t["denial_lines"], shared_providers)


def ar_practice_balance_split(
    spark: SparkSession, tables_dir: str, shared_providers: Sequence[str] = plan.SHARED_PROVIDERS
) -> DataFrame:
    """Open balances per snapshot and practice, shared to the cent where practices overlap."""
    return balances.practice_balance_split(*_inputs(spark, tables_dir), shared_providers)


def ar_collection_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely and how soon open balances of each aging bucket clear."""
    return balances.collection_outlook(Tables(spark, tables_dir)["ar_snapshots"])
