"""Daily bed census.

For one day ``D`` and one source system the census holds a row for every bed
of that source: *open* rows for beds whose occupant (if any) was not
discharged today, empty beds included, and *discharge* rows for yesterday's
occupants discharged today.  It is built from the end-of-day bed census feed,
the accounts of the visits in it and a per-visit pivot of the day's ADT
events.

Semantics kept on purpose:

* pivot columns are **counts**, tested against exactly 0 or 1, so a visit with
  two discharge rows is neither open nor discharged;
* the pivot is per room but joined per visit, so a visit with events in two
  rooms can repeat a bed;
* ``census_count`` is not occupancy: empty beds count 1, a bed emptied by a
  discharge gets a discharge row counting 0, a refilled bed two rows of 1;
* a bed vacated by a visit without an account has no row at all;
* ``NOT IN`` over vacated bed names is null-aware: a bed with a NULL name is
  dropped only when some bed was vacated.

Beds match feed rows on ``ROOM|BED`` compared without case and trailing
spaces.  Census midnight is 3 ms before ``D`` starts.

Scale notes: the feed, accounts and lookups are staged once per run (a
checkpoint in the shared checkpoint folder), pruned to the two days and the
visits in them, then reused by the three branches.  All joins are equi-joins;
the room and lookup dimensions broadcast, the feed and accounts shuffle on the
visit id when large.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow import runtime
from wardflow.functions import bed_key, composite_key, norm, norm_eq, to_day
from wardflow.functions.dates import DateLike, as_date, ts_literal
from wardflow.operators.relational import flag, mark_in, not_in, stack_distinct, zero_or_missing
from wardflow.plans.encounters import DEPARTMENT_STAYS_SQL
from wardflow.sources.tables import code_set

CENSUS_SOURCE = 3

#: Event subtype text -> pivot count column.
PIVOT_COUNTS = (
    ("Admit", "is_admit"),
    ("LOA Out", "is_loa_begin"),
    ("LOA In", "is_loa_return"),
    ("Discharge", "is_discharge"),
)


def _c(name: str) -> Column:
    return F.col(name)


def census_midnight(day: DateLike) -> dt.datetime:
    return dt.datetime.combine(as_date(day), dt.time()) - dt.timedelta(milliseconds=3)


def on_days(df: DataFrame, ts: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose timestamp falls on a day from ``first`` to ``last`` (a pushed range)."""
    lo = dt.datetime.combine(first, dt.time())
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    return df.where((_c(ts) >= ts_literal(lo)) & (_c(ts) < ts_literal(hi)))


# ------------------------------------------------------------------ ADT pivot
def pivot_events(events: DataFrame) -> DataFrame:
    """Per-visit, per-room counts of admits, leaves, returns and discharges per day."""
    counts = [
        F.count(F.when(norm_eq("event_subtype", text), F.lit(1))).alias(name) for text, name in PIVOT_COUNTS
    ]
    is_discharge = norm_eq("event_subtype", "Discharge")
    grouped = events.groupBy(
        "encounter_id", to_day("event_ts").alias("event_date"), "source_id", "location_id", "room_id"
    ).agg(
        *counts,
        F.max("transfer_to").alias("transfer_to"),
        F.max("transfer_from").alias("transfer_from"),
        F.max(F.when(is_discharge, _c("event_ts"))).alias("discharge_ts"),
    )
    return grouped.select(
        composite_key("encounter_id", "event_date").alias("visit_date_id"),
        "encounter_id", "event_date", "source_id", "location_id", "room_id",
        *[name for _, name in PIVOT_COUNTS],
        "transfer_to", "transfer_from", "discharge_ts",
    )


def daily_event_pivot(events: DataFrame, as_of: DateLike, source_id: int = CENSUS_SOURCE) -> DataFrame:
    d = as_date(as_of)
    day_events = on_days(events, "event_ts", d, d).where(_c("source_id") == source_id)
    return pivot_events(day_events)


# --------------------------------------------------------------- staged inputs
@dataclass
class CensusInputs:
    """Inputs of one census day, pruned and staged once for the three branches."""

    day: dt.date
    source_id: int
    rooms: DataFrame  # the source's rooms with their match key
    beds: DataFrame  # feed rows of yesterday and today: census_day, bed_key, visit_id
    accounts: DataFrame  # accounts of visits in those rows
    pivot: DataFrame  # today's ADT pivot
    lookups: DataFrame

    @property
    def prev_day(self) -> dt.date:
        return self.day - dt.timedelta(days=1)


def stage_inputs(
    rooms: DataFrame, census: DataFrame, accounts: DataFrame, events: DataFrame, lookups: DataFrame,
    as_of: DateLike, source_id: int = CENSUS_SOURCE, stage: bool = True,
) -> CensusInputs:
    """Prunes the sources to one census day and stages the copies once.

    ``stage`` writes reliable checkpoints of the feed, account and lookup
    copies, so the three branches read them instead of the sources and a
    lost executor does not re-read the remote systems.
    """
    d = as_date(as_of)
    p = d - dt.timedelta(days=1)
    src_rooms = rooms.where(_c("source_id") == source_id).select(
        "room_id", "room_name", "location_id", "is_licensed", norm("room_name").alias("_key")
    )
    beds = on_days(census, "census_ts", p, d).select(
        to_day("census_ts").alias("census_day"), bed_key("room_code", "bed_code").alias("_key"), "visit_id"
    )
    visits = beds.where(_c("visit_id").isNotNull()).select(_c("visit_id").alias("_v")).distinct()
    acc = accounts.select(
        "visit_id", "patient_id", "account_number", "admit_ts", "loa_status", "accommodation_id",
        "registration_type_id",
    ).join(visits, _c("visit_id") == _c("_v"), "left_semi")
    look = lookups.where(_c("code_set").isin("accommodation", "registration_type"))
    pivot = daily_event_pivot(events, d, source_id).select(
        "encounter_id", "is_admit", "is_loa_begin", "is_loa_return", "is_discharge", "discharge_ts"
    )
    if stage:
        beds, acc, look, pivot = (runtime.cut_lineage(x) for x in (beds, acc, look, pivot))
    return CensusInputs(d, source_id, src_rooms, beds, acc, pivot, look)


# ---------------------------------------------------------------- branches
def vacated_beds(x: CensusInputs) -> DataFrame:
    """Beds with no occupant today whose occupant yesterday was discharged today exactly once."""
    today = x.beds.where(_c("census_day") == F.lit(x.day))
    today_state = today.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(_c("visit_id").isNull(), F.lit(1))).alias("_empty")
    )
    empty_today = x.rooms.join(today_state, "_key", "left").where(
        _c("_rows").isNull() | (_c("_empty") > 0)
    ).select("room_name", "_key")
    yesterday = x.beds.where((_c("census_day") == F.lit(x.prev_day)) & _c("visit_id").isNotNull()).select(
        "_key", "visit_id"
    )
    discharged_once = x.pivot.where(_c("is_discharge") == 1).select(_c("encounter_id").alias("_enc"))
    return (
        empty_today.join(yesterday, "_key")
        .join(discharged_once, _c("visit_id") == _c("_enc"), "left_semi")
        .select("room_name", "visit_id")
        .distinct()
    )


def _names(x: CensusInputs) -> tuple[DataFrame, DataFrame]:
    lines = code_set(x.lookups, "registration_type").select(
        _c("code_id").alias("_rt_id"), _c("name").alias("service_line")
    )
    care = code_set(x.lookups, "accommodation").select(_c("code_id").alias("_ac_id"), _c("name").alias("level_of_care"))
    return lines, care


def _with_account_and_pivot(df: DataFrame, x: CensusInputs, how: str) -> DataFrame:
    lines, care = _names(x)
    acc = x.accounts.withColumnRenamed("visit_id", "_acc_visit")
    out = df.join(acc, df["visit_id"] == acc["_acc_visit"], how)
    out = out.join(x.pivot, out["_acc_visit"] == x.pivot["encounter_id"], how)
    out = out.join(lines, out["registration_type_id"] == lines["_rt_id"], "left")
    return out.join(care, out["accommodation_id"] == care["_ac_id"], "left")


def _census_row(x: CensusInputs, census_id: Column, run_ts: dt.datetime, **cols: Column) -> list[Column]:
    null_int = F.lit(None).cast("int")
    values = {
        "census_id": census_id,
        "source_id": F.lit(x.source_id).cast("int"),
        "census_date": F.lit(x.day),
        "census_midnight": ts_literal(census_midnight(x.day)),
        "location_id": _c("location_id").cast("bigint"),
        "room_id": _c("room_id").cast("bigint"),
        "patient_id": _c("patient_id").cast("bigint"),
        "visit_id": _c("_acc_visit").cast("bigint"),
        "account_number": _c("account_number"),
        "admit_ts": _c("admit_ts"),
        "discharge_ts": F.lit(None).cast("timestamp_ntz"),
        "service_line": _c("service_line"),
        "level_of_care": _c("level_of_care"),
        "is_licensed": _c("is_licensed").cast("int"),
        "is_admit": _c("is_admit").cast("int"),
        "is_loa_begin": _c("is_loa_begin").cast("int"),
        "is_loa": null_int,
        "is_loa_return": _c("is_loa_return").cast("int"),
        "is_discharge": null_int,
        "is_active": F.lit(1),
        "census_count": null_int,
        "count_override": null_int,
        "count_override_ts": F.lit(None).cast("timestamp_ntz"),
        "updated_ts": ts_literal(run_ts),
    }
    values.update(cols)
    return [v.alias(k) for k, v in values.items()]


def open_bed_rows(x: CensusInputs, vacated: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every bed not vacated today whose occupant, if any, was not discharged today."""
    not_vacated = not_in(x.rooms, "room_name", vacated, "room_name")
    today = x.beds.where(_c("census_day") == F.lit(x.day)).select("_key", "visit_id")
    beds = not_vacated.join(today, "_key", "left")
    rows = _with_account_and_pivot(beds, x, "left").where(zero_or_missing(_c("is_discharge")))
    return rows.select(
        *_census_row(
            x, composite_key("room_id", F.lit(x.day)), run_ts,
            is_loa=flag(F.lower(_c("loa_status")) == "y"),
            is_discharge=F.lit(0),
            census_count=F.lit(1),
        )
    ).distinct()


def discharged_bed_rows(x: CensusInputs, vacated: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Yesterday's occupants discharged today exactly once, per bed."""
    yesterday = x.beds.where(_c("census_day") == F.lit(x.prev_day)).select("_key", "visit_id")
    beds = x.rooms.join(yesterday, "_key")
    rows = _with_account_and_pivot(beds, x, "inner").where(_c("is_discharge") == 1)
    rows = mark_in(rows, "room_name", vacated, "room_name", "_vacated")
    vac = _c("_vacated")
    base_id = composite_key("room_id", F.lit(x.day))
    return rows.select(
        *_census_row(
            x, F.when(vac, base_id).otherwise(F.concat(base_id, F.lit("|d"))), run_ts,
            discharge_ts=_c("discharge_ts"),
            is_loa=F.lit(0),
            is_discharge=F.lit(1),
            census_count=F.when(vac, F.lit(0)).otherwise(F.lit(1)),
        )
    ).distinct()


def room_census_day(x: CensusInputs, run_ts: dt.datetime, swap_loa: bool = False) -> DataFrame:
    """Open and discharge rows of one day, identical rows once.

    ``swap_loa`` stores the LOA and LOA-return flags in each other's columns,
    reproducing a positional insert that bound them the wrong way round.
    """
    vacated = vacated_beds(x)
    rows = stack_distinct(open_bed_rows(x, vacated, run_ts), discharged_bed_rows(x, vacated, run_ts))
    if swap_loa:
        rows = rows.withColumnsRenamed({"is_loa": "is_loa_return", "is_loa_return": "is_loa"})
    return rows


def prior_day_match(discharges: DataFrame, prior_day_rows: DataFrame) -> DataFrame:
    """Discharge rows paired with yesterday's rows of the same room and patient."""
    prior = prior_day_rows.select(
        _c("room_id").alias("_p_room"), _c("patient_id").alias("_p_patient"),
        _c("census_id").alias("prior_census_id"), _c("census_count").alias("prior_census_count"),
        _c("visit_id").alias("prior_visit_id"),
    )
    cond = (discharges["room_id"] == prior["_p_room"]) & (discharges["patient_id"] == prior["_p_patient"])
    return discharges.join(prior, cond, "left").select(
        "census_id", "room_id", "patient_id", "prior_census_id", "prior_census_count", "prior_visit_id"
    )


# ------------------------------------------------------------ occupancy reports
def matched_feed(census: DataFrame, rooms: DataFrame, source_id: int = CENSUS_SOURCE) -> DataFrame:
    """Distinct (census day, room, visit) of feed rows with a visit matching a source room."""
    r = rooms.where(_c("source_id") == source_id).select(
        "room_id", "location_id", "is_licensed", norm("room_name").alias("_key")
    )
    feed = census.where(_c("visit_id").isNotNull()).select(
        to_day("census_ts").alias("census_date"), bed_key("room_code", "bed_code").alias("_key"), "visit_id"
    ).distinct()
    return feed.join(r, "_key").select("census_date", "room_id", "location_id", "is_licensed", "visit_id")


def census_days(census: DataFrame) -> DataFrame:
    return census.select(to_day("census_ts").alias("census_date")).distinct()


def _day_grid(keys: DataFrame, census: DataFrame, skip_first: bool = False) -> DataFrame:
    """``keys`` rows repeated for every census day present in the feed.

    The day range is two scalars read from the feed; each key row explodes
    over it and a semi join keeps the days that are present, so no cross
    join is planned.
    """
    days = census_days(census)
    lo, hi = census.agg(F.min(to_day("census_ts")), F.max(to_day("census_ts"))).first()
    if lo is None:
        return keys.withColumn("census_date", F.lit(None).cast("date")).limit(0)
    first = lo + dt.timedelta(days=1) if skip_first else lo
    if first > hi:
        return keys.withColumn("census_date", F.lit(None).cast("date")).limit(0)
    grid = keys.withColumn("census_date", F.explode(F.sequence(F.lit(first), F.lit(hi))))
    return grid.join(F.broadcast(days), "census_date", "left_semi")


def unit_occupancy_daily(census: DataFrame, rooms: DataFrame, source_id: int = CENSUS_SOURCE) -> DataFrame:
    src = rooms.where(_c("source_id") == source_id)
    beds = src.groupBy("location_id").agg(F.count(F.lit(1)).alias("beds"))
    occ = matched_feed(census, rooms, source_id)
    per = occ.groupBy("census_date", "location_id").agg(
        F.count_distinct("room_id").alias("occupied_beds"), F.count_distinct("visit_id").alias("patients")
    )
    grid = _day_grid(beds, census)
    return grid.join(per, ["census_date", "location_id"], "left").select(
        "census_date", "location_id", "beds",
        F.coalesce(_c("occupied_beds"), F.lit(0)).alias("occupied_beds"),
        F.coalesce(_c("patients"), F.lit(0)).alias("patients"),
    )


def unit_stay_lengths(census: DataFrame, rooms: DataFrame, source_id: int = CENSUS_SOURCE) -> DataFrame:
    """Length of unbroken runs of census days of one visit in one unit, per unit."""
    days = matched_feed(census, rooms, source_id).select("location_id", "visit_id", "census_date").distinct()
    nth = F.row_number().over(Window.partitionBy("location_id", "visit_id").orderBy("census_date"))
    stays = days.withColumn("run", F.date_sub("census_date", nth)).groupBy("location_id", "visit_id", "run").agg(
        F.count(F.lit(1)).alias("days"), F.min("census_date").alias("first"), F.max("census_date").alias("last")
    )
    bound = lambda pick: census.agg(pick(to_day("census_ts"))).scalar()
    cut = (_c("first") == bound(F.min)) | (_c("last") == bound(F.max))
    return stays.withColumn("cut", flag(cut)).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("cut").alias("cut_stays"), F.avg("days").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
    )


def reconcile_with_stays(census: DataFrame, rooms: DataFrame, stays: DataFrame, source_id: int = CENSUS_SOURCE) -> DataFrame:
    """Visits that the census, the movement ``stays`` or both put in each unit at the end of each census day."""
    grid = _day_grid(rooms.where(_c("source_id") == source_id).select("location_id").distinct(), census)
    bound = lambda pick: census.agg(pick(to_day("census_ts"))).scalar()
    since, last = F.greatest(to_day("start_ts"), bound(F.min)), bound(F.max)
    until = F.least(F.coalesce(F.date_sub(to_day("end_ts"), 1), last), last)
    nights = stays.withColumns({"since": since, "until": until}).where("since <= until").select(
        F.explode(F.sequence("since", "until")).alias("census_date"),
        _c("department_id").alias("location_id"), _c("encounter_id").alias("visit_id"), F.lit(2).alias("side"),
    )
    seen = matched_feed(census, rooms, source_id).select("census_date", "location_id", "visit_id", F.lit(1).alias("side"))
    sides = seen.unionByName(nights).groupBy("census_date", "location_id", "visit_id").agg(F.bit_or("side").alias("side"))
    count = lambda side, name: F.count_if(_c("side") == side).alias(name)
    per = sides.groupBy("census_date", "location_id").agg(count(3, "in_both"), count(1, "census_only"), count(2, "adt_only"))
    return grid.join(per, ["census_date", "location_id"], "left").fillna(0, ["in_both", "census_only", "adt_only"]).select(
        "census_date", "location_id", "in_both", "census_only", "adt_only"
    )


def occupancy_rate_licensed(census: DataFrame, rooms: DataFrame, source_id: int = CENSUS_SOURCE) -> DataFrame:
    lic = rooms.where((_c("source_id") == source_id) & (_c("is_licensed") == 1))
    beds = lic.groupBy("location_id").agg(F.count(F.lit(1)).alias("licensed_beds"))
    occ = matched_feed(census, rooms, source_id).where(_c("is_licensed") == 1)
    per = occ.groupBy("census_date", "location_id").agg(F.count_distinct("room_id").alias("occupied_licensed_beds"))
    grid = _day_grid(beds, census)
    out = grid.join(per, ["census_date", "location_id"], "left").withColumn(
        "occupied_licensed_beds", F.coalesce(_c("occupied_licensed_beds"), F.lit(0))
    )
    return out.select(
        "census_date", "location_id", "licensed_beds", "occupied_licensed_beds",
        (_c("occupied_licensed_beds").cast("double") / _c("licensed_beds")).alias("occupancy_rate"),
    )


def census_by_service_line(
    census: DataFrame, rooms: DataFrame, accounts: DataFrame, lookups: DataFrame, source_id: int = CENSUS_SOURCE
) -> DataFrame:
    visits = matched_feed(census, rooms, source_id).select("census_date", "visit_id").distinct()
    lines = code_set(lookups, "registration_type").select(_c("code_id").alias("_rt"), _c("name").alias("service_line"))
    acc = accounts.select(_c("visit_id").alias("_av"), "registration_type_id").join(
        lines, _c("registration_type_id") == _c("_rt"), "left"
    ).select("_av", "service_line")
    x = visits.join(acc, visits["visit_id"] == acc["_av"], "left")
    return x.groupBy("census_date", "service_line").agg(F.count_distinct("visit_id").alias("patients"))


def bed_turnover_daily(census: DataFrame, rooms: DataFrame, source_id: int = CENSUS_SOURCE) -> DataFrame:
    """Vacated, filled and turned-over beds per unit and day against the day before.

    Visit sets are compared by counts: today's visits, yesterday's visits and
    the visits present on both days (an equi-join on room, visit and day).
    """
    occ = matched_feed(census, rooms, source_id).select("census_date", "room_id", "visit_id").distinct()
    per = occ.groupBy("room_id", "census_date").agg(F.count(F.lit(1)).alias("t"))
    prev = per.select("room_id", F.date_add("census_date", 1).alias("census_date"), _c("t").alias("p"))
    shifted = occ.select("room_id", "visit_id", F.date_add("census_date", 1).alias("census_date"))
    common = occ.join(shifted, ["room_id", "visit_id", "census_date"]).groupBy("room_id", "census_date").agg(
        F.count(F.lit(1)).alias("c")
    )
    src = rooms.where(_c("source_id") == source_id).select("room_id", "location_id")
    grid = _day_grid(src, census, skip_first=True)
    x = (
        grid.join(per, ["room_id", "census_date"], "left")
        .join(prev, ["room_id", "census_date"], "left")
        .join(common, ["room_id", "census_date"], "left")
        .select(
            "census_date", "location_id",
            F.coalesce(_c("t"), F.lit(0)).alias("t"), F.coalesce(_c("p"), F.lit(0)).alias("p"),
            F.coalesce(_c("c"), F.lit(0)).alias("c"),
        )
    )
    return x.groupBy("census_date", "location_id").agg(
        F.count(F.when((_c("p") > 0) & (_c("t") == 0), F.lit(1))).alias("vacated"),
        F.count(F.when((_c("p") == 0) & (_c("t") > 0), F.lit(1))).alias("filled"),
        F.count(F.when((_c("p") > 0) & (_c("t") > 0) & (_c("c") == 0), F.lit(1))).alias("turned"),
    )


def occupancy_forecast(occupancy: DataFrame, horizon_days: int = 7, half_life_weeks: float = 3.0) -> DataFrame:
    """Occupied beds per unit on the ``horizon_days`` after the census ends.

    A day's forecast is the mean of all earlier same weekdays of the unit, where
    a day counts half as much as one ``half_life_weeks`` later.
    """
    last = occupancy.agg(F.max("census_date").alias("_last"))
    dated = occupancy.crossJoin(F.broadcast(last))  # one row
    weight = F.pow(F.lit(0.5), F.datediff("_last", "census_date") / (7 * half_life_weeks))
    by_dow = dated.groupBy("location_id", "_last", F.dayofweek("census_date").alias("_dow")).agg(
        (F.sum(weight * _c("occupied_beds")) / F.sum(weight)).alias("forecast_occupied_beds"), F.count(F.lit(1)).alias("basis_days")
    )
    ahead = by_dow.select("location_id", "_last").distinct().select(
        "location_id", "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("_k")
    ).withColumn("forecast_date", F.date_add("_last", _c("_k")))
    return ahead.join(
        by_dow, ["location_id", "_last"], "left"
    ).where(F.dayofweek("forecast_date") == _c("_dow")).select(
        "location_id", "forecast_date", "forecast_occupied_beds", "basis_days"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for source 3.


def _pivot_sql(day: str) -> str:
    return f"""
SELECT CAST(encounter_id AS VARCHAR) || '|' || strftime(CAST(event_ts AS DATE), '%Y-%m-%d') AS visit_date_id,
       encounter_id, CAST(event_ts AS DATE) AS event_date, source_id, location_id, room_id,
       count(*) FILTER (WHERE lower(rtrim(event_subtype)) = 'admit') AS is_admit,
       count(*) FILTER (WHERE lower(rtrim(event_subtype)) = 'loa out') AS is_loa_begin,
       count(*) FILTER (WHERE lower(rtrim(event_subtype)) = 'loa in') AS is_loa_return,
       count(*) FILTER (WHERE lower(rtrim(event_subtype)) = 'discharge') AS is_discharge,
       max(transfer_to) AS transfer_to, max(transfer_from) AS transfer_from,
       max(event_ts) FILTER (WHERE lower(rtrim(event_subtype)) = 'discharge') AS discharge_ts
FROM adt_events WHERE CAST(event_ts AS DATE) = DATE '{day}' AND source_id = 3
GROUP BY encounter_id, CAST(event_ts AS DATE), source_id, location_id, room_id
"""


def _census_ctes(day: str) -> str:
    return f"""
r AS (SELECT *, lower(rtrim(room_name)) AS k FROM rooms WHERE source_id = 3),
bc AS (SELECT CAST(census_ts AS DATE) AS d, lower(rtrim(room_code || '|' || bed_code)) AS k, visit_id FROM bed_census),
piv AS ({_pivot_sql(day)}),
vac AS (
  SELECT DISTINCT r.room_name, y.visit_id
  FROM r
  LEFT JOIN bc c ON r.k = c.k AND c.d = DATE '{day}'
  JOIN bc y ON r.k = y.k AND y.d = DATE '{day}' - 1
  JOIN piv a ON y.visit_id = a.encounter_id
  WHERE c.visit_id IS NULL AND a.is_discharge = 1),
rt AS (SELECT DISTINCT code_id, name FROM code_lookups WHERE code_set = 'registration_type'),
ac AS (SELECT DISTINCT code_id, name FROM code_lookups WHERE code_set = 'accommodation')"""


def _census_columns(day: str) -> str:
    return f"""3 AS source_id, DATE '{day}' AS census_date,
       CAST(DATE '{day}' AS TIMESTAMP) - INTERVAL 3 MILLISECOND AS census_midnight,
       r.location_id, r.room_id, a.patient_id, a.visit_id, a.account_number, a.admit_ts,"""


def open_rows_sql(day: str) -> str:
    return f"""
WITH {_census_ctes(day)}
SELECT DISTINCT CAST(r.room_id AS VARCHAR) || '|{day}' AS census_id, {_census_columns(day)}
       CAST(NULL AS TIMESTAMP) AS discharge_ts, rt.name AS service_line, ac.name AS level_of_care,
       r.is_licensed, CAST(p.is_admit AS INTEGER) AS is_admit, CAST(p.is_loa_begin AS INTEGER) AS is_loa_begin,
       CASE WHEN lower(a.loa_status) = 'y' THEN 1 ELSE 0 END AS is_loa,
       CAST(p.is_loa_return AS INTEGER) AS is_loa_return, 0 AS is_discharge, 1 AS is_active, 1 AS census_count,
       CAST(NULL AS INTEGER) AS count_override, CAST(NULL AS TIMESTAMP) AS count_override_ts
FROM r
LEFT JOIN bc c ON r.k = c.k AND c.d = DATE '{day}'
LEFT JOIN accounts a ON c.visit_id = a.visit_id
LEFT JOIN piv p ON a.visit_id = p.encounter_id
LEFT JOIN rt ON a.registration_type_id = rt.code_id
LEFT JOIN ac ON a.accommodation_id = ac.code_id
WHERE coalesce(p.is_discharge, 0) = 0 AND r.room_name NOT IN (SELECT room_name FROM vac)
"""


def discharge_rows_sql(day: str) -> str:
    return f"""
WITH {_census_ctes(day)}
SELECT DISTINCT CAST(r.room_id AS VARCHAR) || '|{day}' || CASE WHEN v.room_name IS NULL THEN '|d' ELSE '' END
         AS census_id, {_census_columns(day)}
       p.discharge_ts, rt.name AS service_line, ac.name AS level_of_care,
       r.is_licensed, CAST(p.is_admit AS INTEGER) AS is_admit, CAST(p.is_loa_begin AS INTEGER) AS is_loa_begin,
       0 AS is_loa, CAST(p.is_loa_return AS INTEGER) AS is_loa_return, 1 AS is_discharge, 1 AS is_active,
       CASE WHEN v.room_name IS NULL THEN 1 ELSE 0 END AS census_count,
       CAST(NULL AS INTEGER) AS count_override, CAST(NULL AS TIMESTAMP) AS count_override_ts
FROM r
JOIN bc y ON r.k = y.k AND y.d = DATE '{day}' - 1
JOIN accounts a ON y.visit_id = a.visit_id
JOIN piv p ON a.visit_id = p.encounter_id
LEFT JOIN (SELECT DISTINCT room_name FROM vac) v ON r.room_name = v.room_name
LEFT JOIN rt ON a.registration_type_id = rt.code_id
LEFT JOIN ac ON a.accommodation_id = ac.code_id
WHERE p.is_discharge = 1
"""


def room_census_day_sql(day: str) -> str:
    return f"({open_rows_sql(day)}) UNION ({discharge_rows_sql(day)})"


ADT_DAILY_EVENT_PIVOT_SQL = _pivot_sql("2024-06-11")
CENSUS_VACATED_BEDS_SQL = f"WITH {_census_ctes('2024-06-11')} SELECT room_name, visit_id FROM vac"
CENSUS_OPEN_BED_ROWS_SQL = open_rows_sql("2024-06-11")
CENSUS_DISCHARGE_ROWS_SQL = discharge_rows_sql("2024-06-11")
ROOM_CENSUS_DAY_SQL = room_census_day_sql("2024-06-11")

CENSUS_PRIOR_DAY_MATCH_SQL = f"""
SELECT d.census_id, d.room_id, d.patient_id, p.census_id AS prior_census_id, p.census_count AS prior_census_count,
       p.visit_id AS prior_visit_id
FROM ({CENSUS_DISCHARGE_ROWS_SQL}) d
LEFT JOIN ({room_census_day_sql('2024-06-10')}) p ON p.room_id = d.room_id AND p.patient_id = d.patient_id
"""

CENSUS_HISTORY_DAYS_SQL = f"""
SELECT * REPLACE (0 AS is_active) FROM ({room_census_day_sql('2024-06-09')})
UNION ALL SELECT * REPLACE (0 AS is_active) FROM ({room_census_day_sql('2024-06-10')})
UNION ALL SELECT * FROM ({room_census_day_sql('2024-06-11')})
"""

CENSUS_BACKFILL_RESTART_SQL = " UNION ALL ".join(
    f"SELECT DATE '{day}' AS census_date, count(*) AS row_count, "
    f"{'count(*)' if active else 'CAST(0 AS BIGINT)'} AS active_rows FROM ({room_census_day_sql(day)})"
    for day, active in (
        ("2024-06-01", False), ("2024-06-02", False), ("2024-06-03", False), ("2024-06-04", True),
        ("2024-06-05", True),
    )
)

OCCUPANCY_CTES = """
r AS (SELECT * FROM rooms WHERE source_id = 3),
days AS (SELECT DISTINCT CAST(census_ts AS DATE) AS d FROM bed_census),
occ AS (SELECT DISTINCT CAST(b.census_ts AS DATE) AS d, r.room_id, r.location_id, r.is_licensed, b.visit_id
        FROM bed_census b JOIN r ON lower(rtrim(r.room_name)) = lower(rtrim(b.room_code || '|' || b.bed_code))
        WHERE b.visit_id IS NOT NULL)"""

UNIT_OCCUPANCY_DAILY_SQL = f"""
WITH {OCCUPANCY_CTES},
beds AS (SELECT location_id, count(*) AS beds FROM r GROUP BY 1),
o AS (SELECT d, location_id, count(DISTINCT room_id) AS occ, count(DISTINCT visit_id) AS pat FROM occ GROUP BY 1, 2)
SELECT days.d AS census_date, beds.location_id, beds.beds, coalesce(o.occ, 0) AS occupied_beds,
       coalesce(o.pat, 0) AS patients
FROM days CROSS JOIN beds LEFT JOIN o ON o.d = days.d AND o.location_id = beds.location_id
"""

OCCUPANCY_RATE_LICENSED_SQL = f"""
WITH {OCCUPANCY_CTES},
beds AS (SELECT location_id, count(*) AS licensed_beds FROM r WHERE is_licensed = 1 GROUP BY 1),
o AS (SELECT d, location_id, count(DISTINCT room_id) AS occ FROM occ WHERE is_licensed = 1 GROUP BY 1, 2)
SELECT days.d AS census_date, beds.location_id, beds.licensed_beds, coalesce(o.occ, 0) AS occupied_licensed_beds,
       coalesce(o.occ, 0) / beds.licensed_beds AS occupancy_rate
FROM days CROSS JOIN beds LEFT JOIN o ON o.d = days.d AND o.location_id = beds.location_id
"""

CENSUS_BY_SERVICE_LINE_SQL = f"""
WITH {OCCUPANCY_CTES}
SELECT o.d AS census_date, rt.name AS service_line, count(DISTINCT o.visit_id) AS patients
FROM (SELECT DISTINCT d, visit_id FROM occ) o
LEFT JOIN accounts a ON a.visit_id = o.visit_id
LEFT JOIN (SELECT DISTINCT code_id, name FROM code_lookups WHERE code_set = 'registration_type') rt
  ON rt.code_id = a.registration_type_id
GROUP BY 1, 2
"""

BED_TURNOVER_DAILY_SQL = f"""
WITH {OCCUPANCY_CTES},
v AS (SELECT DISTINCT d, room_id, visit_id FROM occ),
t AS (SELECT room_id, d, count(*) AS n FROM v GROUP BY 1, 2),
c AS (SELECT a.room_id, a.d, count(*) AS n FROM v a JOIN v b
        ON a.room_id = b.room_id AND a.visit_id = b.visit_id AND b.d = a.d - 1 GROUP BY 1, 2),
g AS (SELECT r.room_id, r.location_id, days.d FROM r CROSS JOIN days WHERE days.d > (SELECT min(d) FROM days)),
s AS (SELECT g.d, g.location_id, coalesce(t.n, 0) AS tn, coalesce(p.n, 0) AS pn, coalesce(c.n, 0) AS cn
      FROM g LEFT JOIN t ON t.room_id = g.room_id AND t.d = g.d
      LEFT JOIN t p ON p.room_id = g.room_id AND p.d = g.d - 1
      LEFT JOIN c ON c.room_id = g.room_id AND c.d = g.d)
SELECT d AS census_date, location_id,
       count(*) FILTER (WHERE pn > 0 AND tn = 0) AS vacated,
       count(*) FILTER (WHERE pn = 0 AND tn > 0) AS filled,
       count(*) FILTER (WHERE pn > 0 AND tn > 0 AND cn = 0) AS turned
FROM s GROUP BY 1, 2
"""

CENSUS_LENGTH_OF_STAY_BY_UNIT_SQL = f"""
WITH {OCCUPANCY_CTES},
v AS (SELECT DISTINCT location_id, visit_id, d FROM occ),
g AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY location_id, visit_id ORDER BY d) AS INTEGER) AS run FROM v),
s AS (SELECT location_id, count(*) AS days, min(d) = (SELECT min(d) FROM days) OR max(d) = (SELECT max(d) FROM days) AS cut
      FROM g GROUP BY location_id, visit_id, run)
SELECT location_id, count(*) AS stays, count(*) FILTER (WHERE cut) AS cut_stays, avg(days) AS mean_days,
       CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days
FROM s GROUP BY 1
"""

CENSUS_ADT_RECONCILIATION_SQL = f"""
WITH {OCCUPANCY_CTES},
stays AS (
  SELECT s.* FROM ({DEPARTMENT_STAYS_SQL}) s
  WHERE start_event_id IN (SELECT event_id FROM adt_events WHERE source_id = 3)),
grid AS (SELECT d, location_id FROM days CROSS JOIN (SELECT DISTINCT location_id FROM r)),
c AS (SELECT DISTINCT d, location_id, visit_id FROM occ),
a AS (SELECT DISTINCT d, department_id AS location_id, encounter_id AS visit_id FROM stays JOIN days
      ON start_ts < d + INTERVAL 1 DAY AND (end_ts IS NULL OR end_ts >= d + INTERVAL 1 DAY)),
b AS (SELECT coalesce(c.d, a.d) AS d, coalesce(c.location_id, a.location_id) AS location_id, c.visit_id AS cv, a.visit_id AS av
      FROM c FULL JOIN a ON c.d = a.d AND c.location_id = a.location_id AND c.visit_id = a.visit_id)
SELECT grid.d AS census_date, grid.location_id, count(*) FILTER (WHERE cv IS NOT NULL AND av IS NOT NULL) AS in_both,
       count(*) FILTER (WHERE cv IS NOT NULL AND av IS NULL) AS census_only, count(*) FILTER (WHERE cv IS NULL AND av IS NOT NULL) AS adt_only
FROM grid LEFT JOIN b ON b.d = grid.d AND b.location_id = grid.location_id GROUP BY 1, 2
"""
