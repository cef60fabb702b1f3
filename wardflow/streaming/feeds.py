"""Structured Streaming jobs over delivered feed files.

Each job reads a *landing folder* into which the source system drops
Parquet deliveries.  Files are taken oldest first (``maxFilesPerTrigger``
bounds a micro-batch), state lives in the job's checkpoint folder, and the
job runs with ``trigger(availableNow=True)``: it processes everything
delivered so far and stops, so a scheduler can start it again later and it
resumes exactly where it stopped.

Results reach their tables in one of two exactly-once ways:

* append-only results use Spark's file sink, whose commit log makes each
  micro-batch's files visible once;
* aggregates run in *update* mode: each micro-batch emits the full current
  value of every group it changed, and :func:`upsert` replaces those groups'
  rows in the target.  Replaying a batch after a failure writes the same
  values again, so the table converges to the same state.

Event-time watermarks bound the state where the feed promises a maximum
lateness; where it does not (charges may post months late), the state holds
one row per group, which a RocksDB state store keeps on disk.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardflow import runtime, schemas
from wardflow.functions import composite_key, norm_eq, to_day
from wardflow.plans import denials as denial_plan
from wardflow.plans import measures
from wardflow.plans.census import PIVOT_COUNTS
from wardflow.plans.encounters import department_stays
from wardflow.plans.labor import PAY_CALENDAR, PayCalendar
from wardflow.sinks.tables import ParquetTable


#: Delivered files of one micro-batch at most.
MAX_FILES = 1000


def _c(name: str) -> Column:
    return F.col(name)


def read_feed(spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """A streaming read of a landing folder of Parquet deliveries of ``table``."""
    return (
        spark.readStream.schema(schemas.source_schema(table))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Runs a streaming query over everything delivered so far, then returns."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def day_time(day: Column) -> Column:
    """Midnight UTC of a date as a TIMESTAMP, for event-time watermarks on day keys."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)


def upsert(table: ParquetTable, updates: DataFrame, key: Sequence[str], keep: Column | None = None) -> None:
    """Replaces the rows of ``table`` whose ``key`` appears in ``updates`` and adds the rest.

    Updates for which ``keep`` does not hold only remove what they replace.

    Only partitions that receive updates are rewritten; their partition
    values are read from the (small) micro-batch.
    """
    updates = updates.persist()
    try:
        keys = updates.select(*[_c(k).alias(f"_u_{k}") for k in key]).distinct()
        if table.partition_by:
            touched = {tuple(r) for r in updates.select(*table.partition_by).distinct().collect()}

            def hit(p: dict) -> bool:
                return tuple(p[c] for c in table.partition_by) in touched
        else:
            def hit(p: dict) -> bool:
                return True

        def keep_others(current: DataFrame) -> DataFrame:
            cond = reduce(lambda a, b: a & b, [current[k].eqNullSafe(keys[f"_u_{k}"]) for k in key])
            return current.join(keys, cond, "left_anti")

        table.load(updates if keep is None else updates.where(keep), rewrite=[(hit, keep_others)])
    finally:
        updates.unpersist()


# --------------------------------------------------------------- ADT pivot
def adt_daily_pivot(
    spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
    max_files_per_trigger: int = MAX_FILES,
) -> DataFrame:
    """Keeps the per-visit, per-room daily ADT pivot of every day and source current.

    Events count however late they arrive, so the state of all days is kept (in
    RocksDB at scale).  The target is partitioned by month, so a micro-batch
    rewrites few partitions.
    """
    table = ParquetTable(spark, target, f"{schemas.ADT_PIVOT}, event_month date", partition_by=("event_month",))
    events = read_feed(spark, landing_dir, "adt_events", max_files_per_trigger)
    keyed = events.withColumn("event_date", to_day("event_ts"))
    counts = [F.count(F.when(norm_eq("event_subtype", text), F.lit(1))).alias(name) for text, name in PIVOT_COUNTS]
    agg = (
        keyed.groupBy("encounter_id", "event_date", "source_id", "location_id", "room_id")
        .agg(
            *counts,
            F.max("transfer_to").alias("transfer_to"),
            F.max("transfer_from").alias("transfer_from"),
            F.max(F.when(norm_eq("event_subtype", "Discharge"), _c("event_ts"))).alias("discharge_ts"),
        )
    )

    def merge(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.withColumn("visit_date_id", composite_key("encounter_id", "event_date")).withColumn(
            "event_month", F.trunc("event_date", "month")
        )
        upsert(table, table.conform(rows), ["encounter_id", "event_date", "source_id", "location_id", "room_id"])

    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return table.read().drop("event_month")


# ------------------------------------------------------------- AR snapshots
def ar_snapshot_ingest(
    spark: SparkSession, landing_dir: str, target: str, checkpoint: str, max_files_per_trigger: int = MAX_FILES
) -> DataFrame:
    """Appends snapshot deliveries to a table partitioned by snapshot date, dropping exact redeliveries.

    Rows identical in all columns (load time included) are written once, however
    much later they come again; restatements differ and are kept.  Each
    micro-batch is compared with the snapshot dates that it touches.
    """
    cols = schemas.column_names(schemas.SOURCES["ar_snapshots"])
    table = ParquetTable(spark, target, schemas.SOURCES["ar_snapshots"], partition_by=("snapshot_date",))

    def add(batch: DataFrame, _batch_id: int) -> None:
        dates = F.broadcast(batch.select(_c("snapshot_date").alias("_date")).distinct())  # one row per delivered day
        current = table.read().join(dates, _c("snapshot_date").eqNullSafe(_c("_date")), "left_semi")
        table.append(batch.select(*cols).subtract(current.select(*cols)))

    rows = read_feed(spark, landing_dir, "ar_snapshots", max_files_per_trigger)
    run_until_caught_up(rows.writeStream.foreachBatch(add), checkpoint)
    return table.read().select(*cols)


# -------------------------------------------------------------- case counts
CASE_COUNTS = "location_id bigint, pay_date date, cases bigint"


def case_counts_by_pay_date(
    spark: SparkSession, landing_dir: str, target: str, checkpoint: str, calendar: PayCalendar = PAY_CALENDAR,
    max_files_per_trigger: int = MAX_FILES,
) -> DataFrame:
    """Distinct posted cases per location and pay date, kept current as case rows arrive.

    A case counts once per (location, pay date) however many rows it has:
    the first posted row of each is kept by streaming deduplication, and the
    count per group is maintained as an update-mode aggregate.
    """
    table = ParquetTable(spark, target, CASE_COUNTS, partition_by=("pay_date",))
    cases = read_feed(spark, landing_dir, "surgical_cases", max_files_per_trigger)
    posted = (
        cases.where(norm_eq("log_status", "Posted"))
        .select("case_id", "location_id", calendar.pay_date("service_ts").alias("pay_date"))
        .where(_c("pay_date").isNotNull())
        .dropDuplicates(["case_id", "location_id", "pay_date"])
    )
    agg = posted.groupBy("location_id", "pay_date").agg(F.count(F.lit(1)).alias("cases"))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert(table, table.conform(batch), ["location_id", "pay_date"])

    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return table.read()


# ------------------------------------------------------------- charge units
HOURLY_UNITS = "department_id bigint, hour_start timestamp_ntz, units bigint, charge_rows bigint, service_month date"


def hour_start(ts: str) -> Column:
    """The hour of a zone-less timestamp, whatever the session's time zone."""
    return F.expr(f"{ts} - make_dt_interval(0, 0, extract(MINUTE FROM {ts}), extract(SECOND FROM {ts}))")


def charge_units_hourly(
    spark: SparkSession, landing_dir: str, target: str, checkpoint: str, max_files_per_trigger: int = MAX_FILES
) -> DataFrame:
    """Hourly units per department of active charges; late postings update closed hours."""
    table = ParquetTable(spark, target, HOURLY_UNITS, partition_by=("service_month",))
    charges = read_feed(spark, landing_dir, "charge_lines", max_files_per_trigger)
    agg = (
        charges.where(norm_eq("txn_type", "Charge") & norm_eq("status", "Active"))
        .groupBy("department_id", hour_start("service_ts").alias("hour_start"))
        .agg(F.sum("units").alias("_units"), F.count(F.lit(1)).alias("charge_rows"))
    )

    def merge(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select(
            "department_id", "hour_start", F.coalesce(_c("_units"), F.lit(0)).alias("units"), "charge_rows",
            F.trunc(to_day("hour_start"), "month").alias("service_month"),
        )
        upsert(table, table.conform(rows), ["department_id", "hour_start"])

    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return table.read().drop("service_month")


# ---------------------------------------------------------- restated units
RESTATED_UNITS = (
    "department_id bigint, period_start date, period_end date, units_now bigint, units_at_close bigint, late_units bigint"
)


def charge_units_restated(
    spark: SparkSession, landing_dir: str, target: str, checkpoint: str, max_files_per_trigger: int = MAX_FILES
) -> DataFrame:
    """Running charge units per department and month, now and at the month's close.

    The stream keeps sums per month of service and of posting in a table beside
    ``target``.  A late posting changes one of them, and the running totals of all
    later months are added up again from these sums, never from the charges.
    """
    sums = ParquetTable(spark, f"{target.rstrip('/')}_sums", measures.CHARGE_SUMS, partition_by=("service_month",))
    totals = ParquetTable(spark, target, RESTATED_UNITS)
    charges = read_feed(spark, landing_dir, "charge_lines", max_files_per_trigger)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert(sums, sums.conform(batch), ["department_id", "service_month", "posted_month"])
        totals.full_refresh(measures.restated_units(sums.read()))

    run_until_caught_up(measures.charge_sums(charges).writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return totals.read()


# --------------------------------------------------------- cases and charges
CHARGE_GAPS = "location_id bigint, service_date date, cases bigint, charges bigint, service_month date"


def case_charge_gaps(
    spark: SparkSession, cases_dir: str, charges_dir: str, target: str, checkpoint: str, max_files_per_trigger: int = MAX_FILES
) -> DataFrame:
    """Surgical cases per location and day that lack a charge there, from both feeds.

    No key links a case to its charges, so each day compares how many there are.
    Either may come first and however late; every case and charge counts once, for
    which the state keeps one key of each.
    """
    table = ParquetTable(spark, target, CHARGE_GAPS, partition_by=("service_month",))
    one = lambda kind, id_, place: [F.lit(kind).alias("kind"), _c(id_).alias("id"), _c(place).alias("location_id"), to_day("service_ts").alias("service_date")]
    posted = read_feed(spark, cases_dir, "surgical_cases", max_files_per_trigger).where(norm_eq("log_status", "Posted"))
    charged = read_feed(spark, charges_dir, "charge_lines", max_files_per_trigger).where(
        norm_eq("txn_type", "Charge") & norm_eq("status", "Active") & _c("department_id").isNotNull()
    )
    both = posted.select(*one("case", "case_id", "location_id")).unionByName(charged.select(*one("charge", "charge_id", "department_id")))
    agg = both.dropDuplicates(["kind", "id", "location_id", "service_date"]).groupBy("location_id", "service_date").agg(
        F.count(F.when(_c("kind") == "case", 1)).alias("cases"), F.count(F.when(_c("kind") == "charge", 1)).alias("charges")
    )

    def merge(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.withColumn("service_month", F.trunc("service_date", "month"))
        upsert(table, table.conform(rows), ["location_id", "service_date"])

    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    lacking = F.greatest(_c("cases") - _c("charges"), F.lit(0)).alias("uncharged_cases")
    return table.read().where("cases > 0").select("location_id", "service_date", "cases", "charges", lacking)


# ------------------------------------------------------------- open stays
LONG_STAYS = (
    "start_event_id bigint, encounter_id bigint, department_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, start_month date"
)


def open_stay_alerts(
    spark: SparkSession, landing_dir: str, target: str, checkpoint: str, limit: dt.timedelta = dt.timedelta(days=14),
    max_files_per_trigger: int = MAX_FILES,
) -> DataFrame:
    """One alert for every department stay that is open, or was, for longer than ``limit``.

    The state holds each encounter's distinct events, and new ones bring its stays up
    to date: a late departure ends an alert's stay or withdraws the alert.  Time is that
    of the latest event seen.  Only stays without a departure within the limit are
    stored in ``target``, so another limit needs another target and checkpoint.
    """
    table = ParquetTable(spark, target, LONG_STAYS, partition_by=("start_month",))
    clock = ParquetTable(spark, f"{target.rstrip('/')}_clock", "latest timestamp_ntz")
    event = F.struct("event_id", "event_type", "event_ts", "department_id")
    agg = read_feed(spark, landing_dir, "adt_events", max_files_per_trigger).groupBy("encounter_id").agg(
        F.collect_set(event).alias("events"), F.max("event_ts").alias("latest")
    )
    after = lambda ts: F.timestamp_add("MICROSECOND", F.lit(limit // dt.timedelta(microseconds=1)), ts)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        stays = department_stays(batch.select("encounter_id", F.inline("events"))).withColumn("start_month", F.trunc("start_ts", "month"))
        long = _c("end_ts").isNull() | (_c("end_ts") > after(_c("start_ts")))
        upsert(table, table.conform(stays), ["start_event_id"], keep=long)
        clock.full_refresh(clock.read().unionByName(batch.select("latest")).agg(F.max("latest").alias("latest")))

    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    now = F.broadcast(clock.read())  # one row
    return table.read().join(now, after(_c("start_ts")) <= _c("latest")).select(
        "start_event_id", "encounter_id", "department_id", "start_ts", after(_c("start_ts")).alias("alert_ts"), "end_ts"
    )


# -------------------------------------------------------- current occupancy
OCCUPANCY = "department_id bigint, arrivals bigint, departures bigint, net bigint"


def current_occupancy(
    spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
    max_files_per_trigger: int = MAX_FILES,
) -> DataFrame:
    """Running arrivals, departures and net patients per department; redeliveries count once."""
    table = ParquetTable(spark, target, OCCUPANCY)
    events = read_feed(spark, landing_dir, "adt_events", max_files_per_trigger)
    unique = events.dropDuplicates(["event_id"])  # however late a row comes again
    agg = unique.groupBy("department_id").agg(
        F.count(F.when(_c("event_type").isin(1, 3), F.lit(1))).alias("arrivals"),
        F.count(F.when(_c("event_type").isin(2, 4), F.lit(1))).alias("departures"),
    )

    def merge(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.withColumn("net", _c("arrivals") - _c("departures"))
        upsert(table, table.conform(rows), ["department_id"])

    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return table.read()


# ----------------------------------------------------------- denials upsert
ID_PLACES = "denial_id bigint, post_date date, id_range bigint"
#: Denial ids whose places are stored together.
ID_RANGE = 1_000_000


def denials_upsert(
    spark: SparkSession, landing_dir: str, lookups: DataFrame, target: str, checkpoint: str,
    prefix: str = denial_plan.SOURCE_PREFIX, max_files_per_trigger: int = MAX_FILES,
) -> DataFrame:
    """Merges arriving denial rows into the conformed fact by ``denial_id``.

    The fact is partitioned by posting date.  A table beside ``target`` notes, by
    ranges of ids, under which dates each id was ever written.  A micro-batch reads
    only the ranges of its own ids there, rewrites the dates that they name without
    these ids, and adds its conformed rows; a redelivered denial therefore replaces
    its old row wherever it was.  Places are noted before the fact changes, so a
    batch that is repeated after a failure finds all of them.
    """
    table = ParquetTable(spark, target, schemas.DENIALS, partition_by=("post_date",))
    places = ParquetTable(spark, f"{target.rstrip('/')}_places", ID_PLACES, partition_by=("id_range",))
    id_range = F.floor(_c("denial_id") / ID_RANGE).alias("id_range")
    rows = read_feed(spark, landing_dir, "denial_lines", max_files_per_trigger)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        run_ts = runtime.run_timestamp(dt.datetime.now())
        conformed = denial_plan.conform_denials(batch.dropDuplicates(["denial_id"]), lookups, run_ts, prefix)
        conformed = table.conform(conformed).persist()
        try:
            ids = conformed.select(_c("denial_id").alias("_id"))
            upsert(places, places.conform(conformed.select("denial_id", "post_date", id_range)), ["denial_id", "post_date"])
            touched = [r[0] for r in conformed.select(id_range).distinct().collect()]
            known = places.read().where(_c("id_range").isin(touched))
            holding = {
                r[0] for r in known.join(ids, known["denial_id"] == ids["_id"], "left_semi")
                .select("post_date").distinct().collect()
            }

            def drop_ids(df: DataFrame) -> DataFrame:
                return df.join(ids, df["denial_id"] == ids["_id"], "left_anti")

            table.load(conformed, rewrite=[(lambda p: p["post_date"] in holding, drop_ids)])
        finally:
            conformed.unpersist()

    run_until_caught_up(rows.writeStream.foreachBatch(merge), checkpoint)
    return table.read()
