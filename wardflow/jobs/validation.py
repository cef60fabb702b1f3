"""Feed validation jobs: counts of problems, with flagged rows kept apart.

Each job writes its flagged rows (long form: source columns, ``reason``,
``rows``) to a quarantine table and, where the feed is loaded onward, its
clean rows to a validated table, both under ``out_dir`` (a new run folder in
the shared checkpoint folder by default).  Counts come from the written
quarantine table where that is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import runtime, schemas
from wardflow.plans import validation as plan
from wardflow.sinks.tables import ParquetTable
from wardflow.sources.tables import Tables


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def _write(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    table = ParquetTable(spark, path, _ddl(df))
    table.full_refresh(df)
    return table.read()


def ar_snapshot_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reads the raw snapshots with the declared schema and splits clean from flagged rows."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or runtime.run_folder(spark, "ar_validation")
    _, flagged, clean = plan.ar_snapshot_validation(t["ar_snapshots"], t["providers"], t["departments"])
    quarantine = _write(spark, flagged, f"{out_dir}/ar_snapshots_quarantine")
    ParquetTable(spark, f"{out_dir}/ar_snapshots_validated", schemas.SOURCES["ar_snapshots"]).full_refresh(clean)
    return plan.count_reasons(quarantine, ["snapshot_date"])


def denial_line_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out_dir = out_dir or runtime.run_folder(spark, "denial_validation")
    _, flagged, _ = plan.denial_line_validation(t["denial_lines"], t["code_lookups"])
    quarantine = _write(spark, flagged, f"{out_dir}/denial_lines_quarantine")
    return plan.count_reasons(quarantine, [F.trunc("post_date", "month").alias("post_month")])


def adt_event_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out_dir = out_dir or runtime.run_folder(spark, "adt_validation")
    counts, flagged = plan.adt_event_validation(t["adt_events"], t["departments"])
    _write(spark, flagged, f"{out_dir}/adt_events_quarantine")
    return counts


def bed_census_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.bed_census_validation(t["bed_census"], t["rooms"], t["accounts"])


def feed_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each feed delivers, and how far back a trailing-window load must reach."""
    t = Tables(spark, tables_dir)
    return plan.delivery_lag({feed: t[feed] for feed in plan.FEED_TIMES})
