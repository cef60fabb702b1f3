"""Census jobs over a tables folder, with guarded loads into the census history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import runtime, schemas
from wardflow.functions.dates import DateLike, as_date
from wardflow.plans import census as plan
from wardflow.plans import encounters
from wardflow.sinks.tables import ParquetTable
from wardflow.sources.tables import Tables

AS_OF = dt.date(2024, 6, 11)


def history_table(spark: SparkSession, path: str) -> ParquetTable:
    """The census history, partitioned by source and census day."""
    return ParquetTable(spark, path, schemas.CENSUS_HISTORY, partition_by=("source_id", "census_date"), sort_by=("room_id",))


def _inputs(spark: SparkSession, tables_dir: str, as_of: DateLike, source_id: int) -> plan.CensusInputs:
    t = Tables(spark, tables_dir)
    return plan.stage_inputs(
        t["rooms"], t["bed_census"], t["accounts"], t["adt_events"], t["code_lookups"], as_of, source_id
    )


def load_census_day(table: ParquetTable, rows: DataFrame, as_of: DateLike, source_id: int) -> None:
    """Replaces the day's rows of the source and retires the previous day's rows.

    Only the previous day is set inactive, so after a skipped day older rows
    stay active until that day is loaded; backfill in date order.
    """
    day = as_date(as_of)
    prev = day - dt.timedelta(days=1)
    table.load(
        rows,
        drop=lambda p: p["source_id"] == source_id and p["census_date"] == day,
        rewrite=[(
            lambda p: p["source_id"] == source_id and p["census_date"] == prev,
            lambda df: df.withColumn("is_active", F.lit(0)),
        )],
    )


def room_census_day(
    spark: SparkSession, tables_dir: str, as_of: DateLike = AS_OF, source_id: int = plan.CENSUS_SOURCE,
    run_ts: dt.datetime | None = None, target: str | None = None, swap_loa: bool = False,
) -> DataFrame:
    """One day's census rows; with ``target`` they are loaded into that history."""
    rows = plan.room_census_day(_inputs(spark, tables_dir, as_of, source_id), runtime.run_timestamp(run_ts), swap_loa)
    if target is not None:
        load_census_day(history_table(spark, target), rows, as_of, source_id)
    return rows


def load_days(
    spark: SparkSession, tables_dir: str, days: Sequence[DateLike], target: str,
    source_id: int = plan.CENSUS_SOURCE,
) -> ParquetTable:
    """Loads the census for each day in the order given."""
    table = history_table(spark, target)
    for day in days:
        room_census_day(spark, tables_dir, day, source_id, target=target)
    return table


def census_history_days(
    spark: SparkSession, tables_dir: str,
    days: Sequence[DateLike] = (dt.date(2024, 6, 9), dt.date(2024, 6, 10), dt.date(2024, 6, 11), dt.date(2024, 6, 11)),
    target: str | None = None,
) -> DataFrame:
    """History after consecutive daily loads and a rerun of the last day."""
    target = target or f"{runtime.run_folder(spark, 'census_history')}/census_history"
    return load_days(spark, tables_dir, days, target).read()


def census_backfill_restart(
    spark: SparkSession, tables_dir: str,
    days: Sequence[DateLike] = (
        dt.date(2024, 6, 1), dt.date(2024, 6, 2), dt.date(2024, 6, 3), dt.date(2024, 6, 5), dt.date(2024, 6, 4)
    ),
    target: str | None = None,
) -> DataFrame:
    """Rows and active rows per day after a stop, a resume and a late backfill."""
    target = target or f"{runtime.run_folder(spark, 'census_backfill')}/census_history"
    hist = load_days(spark, tables_dir, days, target).read()
    return hist.groupBy("census_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("is_active") == 1, F.lit(1))).alias("active_rows"),
    )


def adt_daily_event_pivot(
    spark: SparkSession, tables_dir: str, as_of: DateLike = AS_OF, source_id: int = plan.CENSUS_SOURCE
) -> DataFrame:
    return plan.daily_event_pivot(Tables(spark, tables_dir)["adt_events"], as_of, source_id)


def census_vacated_beds(
    spark: SparkSession, tables_dir: str, as_of: DateLike = AS_OF, source_id: int = plan.CENSUS_SOURCE
) -> DataFrame:
    return plan.vacated_beds(_inputs(spark, tables_dir, as_of, source_id))


def census_open_bed_rows(
    spark: SparkSession, tables_dir: str, as_of: DateLike = AS_OF, source_id: int = plan.CENSUS_SOURCE,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    x = _inputs(spark, tables_dir, as_of, source_id)
    return plan.open_bed_rows(x, plan.vacated_beds(x), runtime.run_timestamp(run_ts))


def census_discharge_rows(
    spark: SparkSession, tables_dir: str, as_of: DateLike = AS_OF, source_id: int = plan.CENSUS_SOURCE,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    x = _inputs(spark, tables_dir, as_of, source_id)
    return plan.discharged_bed_rows(x, plan.vacated_beds(x), runtime.run_timestamp(run_ts))


def census_prior_day_match(
    spark: SparkSession, tables_dir: str, as_of: DateLike = AS_OF, source_id: int = plan.CENSUS_SOURCE
) -> DataFrame:
    run_ts = runtime.run_timestamp()
    discharges = census_discharge_rows(spark, tables_dir, as_of, source_id, run_ts)
    prior = room_census_day(spark, tables_dir, as_date(as_of) - dt.timedelta(days=1), source_id, run_ts)
    return plan.prior_day_match(discharges, prior)


def unit_occupancy_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.unit_occupancy_daily(t["bed_census"], t["rooms"])


def occupancy_rate_licensed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.occupancy_rate_licensed(t["bed_census"], t["rooms"])


def census_by_service_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.census_by_service_line(t["bed_census"], t["rooms"], t["accounts"], t["code_lookups"])


def bed_turnover_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.bed_turnover_daily(t["bed_census"], t["rooms"])


def census_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 7) -> DataFrame:
    """Next week's occupied beds per nursing unit from the occupancy history."""
    return plan.occupancy_forecast(unit_occupancy_daily(spark, tables_dir), horizon_days)


def census_length_of_stay_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that patients stay in each nursing unit, from consecutive census days."""
    t = Tables(spark, tables_dir)
    return plan.unit_stay_lengths(t["bed_census"], t["rooms"])


def census_adt_reconciliation(spark: SparkSession, tables_dir: str, source_id: int = plan.CENSUS_SOURCE) -> DataFrame:
    """Patients per unit and day by the bed census against those by movement events."""
    t = Tables(spark, tables_dir)
    own = t["adt_events"].where(F.col("source_id") == source_id).select(F.col("event_id").alias("start_event_id"))
    stays = encounters.department_stays(t["adt_events"]).join(own, "start_event_id", "left_semi")
    return plan.reconcile_with_stays(t["bed_census"], t["rooms"], stays, source_id)
