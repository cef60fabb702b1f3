"""Denial jobs over a tables folder (or a remote source for the fact refresh)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardflow import runtime, schemas
from wardflow.plans import denials as plan
from wardflow.sinks.tables import ParquetTable
from wardflow.sources.remote import read_remote, read_sliced
from wardflow.sources.tables import Tables


def denials_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, schemas.DENIALS)


def denials_fact(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None, target: str | None = None,
    prefix: str = plan.SOURCE_PREFIX,
) -> DataFrame:
    """Conformed denials; with ``target`` the fact table is fully refreshed with them."""
    t = Tables(spark, tables_dir)
    rows = plan.conform_denials(t["denial_lines"], t["code_lookups"], runtime.run_timestamp(run_ts), prefix)
    if target is not None:
        table = denials_table(spark, target)
        table.full_refresh(rows)
        return table.read()
    return rows


def refresh_denials_from_remote(
    spark: SparkSession, url: str, target: str, properties: Mapping[str, str] | None = None,
    denials_table_name: str = "denial_lines", lookups_table_name: str = "code_lookups", slices: int = 64,
    run_ts: dt.datetime | None = None, prefix: str = plan.SOURCE_PREFIX,
) -> DataFrame:
    """Full refresh of the denials fact straight from the remote source system.

    Source denials are read in ``slices`` parallel slices of ``denial_id``;
    the small reason dimension in one read.  The join runs in Spark.
    """
    denials = read_remote(spark, url, denials_table_name, "denial_id", slices, properties)
    lookups = spark.read.jdbc(url, lookups_table_name, properties=dict(properties or {}))
    rows = plan.conform_denials(denials, lookups, runtime.run_timestamp(run_ts), prefix)
    table = denials_table(spark, target)
    table.full_refresh(rows)
    return table.read()


REMOTE_DENIAL_COLUMNS = schemas.SOURCES["denial_lines"]


def remote_denials_extract(
    spark: SparkSession, tables_dir: str, slices: int = 16, target: str | None = None,
    url: str | None = None, properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Lands the source denial table as a local extract read in parallel slices.

    With ``url`` the source is the remote database (JDBC); without it the
    source is the delivered copy in ``tables_dir``, read with the same slices.
    """
    if url is not None:
        source = read_remote(spark, url, "denial_lines", "denial_id", slices, properties)
    else:
        source = read_sliced(Tables(spark, tables_dir)["denial_lines"], "denial_id", slices)
    table = ParquetTable(
        spark, target or f"{runtime.run_folder(spark, 'denials_extract')}/denial_lines", REMOTE_DENIAL_COLUMNS
    )
    table.full_refresh(source)
    return table.read()


def denials_by_payer_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.by_payer_month(Tables(spark, tables_dir)["denial_lines"])


def denial_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.reason_summary(t["denial_lines"], t["code_lookups"])


def denial_top_reasons_per_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_reasons_per_payer(Tables(spark, tables_dir)["denial_lines"])


def denial_days_to_close_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.days_to_close_stats(Tables(spark, tables_dir)["denial_lines"])


def approx_days_to_close_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.approx_days_to_close_quantiles(Tables(spark, tables_dir)["denial_lines"])


def denied_charges_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.denied_charges_match(t["denial_lines"], t["charge_lines"])


def denial_write_off_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written-off denial dollars by payer and quarter."""
    return plan.write_off_trend(Tables(spark, tables_dir)["denial_lines"])
