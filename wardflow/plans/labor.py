"""Expected staff hours from clinical activity.

Nine *drivers* count activity per location (department) and pay date and
label it with a labor label; the allocation stacks them and prices each row
with the label's hours-per-event rate.  The drivers come in three shapes:

* **case drivers** count distinct posted surgical cases;
* **movement drivers** count distinct qualifying ADT events (admits and
  transfers in whose encounter has an account discharged from one of the
  listed facilities);
* **charge drivers** sum units of hospital-billed, active charges carrying a
  modality flag.

Pay dates come from a 14-day pay calendar.  Day-matched drivers use the
calendar day of the activity time; *exact-matched* drivers only give a pay
date to activity stamped exactly at midnight, and the rest keep a NULL pay
date.  Names, labels and statuses compare ignoring case and trailing spaces.
An unmapped department keeps its row with a NULL label.

Scale notes: every driver is a filtered scan, broadcastable joins against the
department dimension, a semi join against qualifying accounts (shuffled on
the encounter key when accounts are large) and one grouped distinct count,
which Spark plans as a partial aggregate on (group, id) followed by a count,
so a hot department such as a central lab never lands on one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import (
    contains,
    ends_with,
    is_midnight,
    label_exact,
    label_like,
    matches,
    norm,
    norm_eq,
    norm_in,
    pay_date,
    to_day,
)
from wardflow.functions.dates import pay_date_sql
from wardflow.operators.relational import stack, us_date
from wardflow.sources.tables import code_set

MONEY = "decimal(18,2)"

#: Surgery and pain cases: department name -> labor label.
SURGERY_PAIN_LABELS = {
    "NRH PAIN": "Pain North",
    "NRH OR": "Surgery North",
    "SRH PAIN": "Pain South",
    "SRH OR": "Surgery South",
    "ERH OR": "Surgery East",
}
#: Med-surg and ICU transfers: department name -> labor label.
MED_SURG_LABELS = {
    "NRH MED/SURG": "Med-Surg North",
    "SRH MED/SURG": "Med-Surg South",
    "SRH ICU": "ICU South",
    "ERH MED/SURG": "Med-Surg East",
}
#: Emergency arrivals: department name -> labor label.
EMERGENCY_LABELS = {"NRH EMERGENCY": "ER North", "SRH EMERGENCY": "ER South", "ERH EMERGENCY": "ER East"}
#: Gastro arrivals: department name -> labor label.
GASTRO_LABELS = {"SRH ENDOSCOPY": "Gastro South"}
#: Imaging charges: modality flag column -> (department name -> labor label).
IMAGING_LABELS = {
    "is_ct": {"NRH CT": "Imaging CT North", "SRH CT": "Imaging CT South"},
    "is_mri": {"NRH MRI": "Imaging MRI North", "SRH MRI": "Imaging MRI South"},
    "is_ultrasound": {"NRH ULTRASOUND": "Imaging Ultrasound North", "SRH ULTRASOUND": "Imaging Ultrasound South"},
}
#: Site code contained in a department name -> labels of site-level units.
PACU_RULES = (("NRH", "PACU North"), ("SRH", "PACU South"), ("ERH", "PACU East"))
STERILE_RULES = (
    ("NRH", "Sterile Processing North"),
    ("SRH", "Sterile Processing South"),
    ("ERH", "Sterile Processing East"),
)
#: Discharge facilities whose encounters qualify for movement drivers.
QUALIFYING_FACILITIES = (7100001, 7100002, 7100003)
#: First service day of the charge drivers.
CHARGES_SINCE = dt.date(2023, 1, 1)


@dataclass(frozen=True)
class Labels:
    """Which departments feed which staffing labels: by full name, or by a part of the name for site-level units."""

    surgery_pain: Mapping[str, str] = field(default_factory=lambda: SURGERY_PAIN_LABELS)
    med_surg: Mapping[str, str] = field(default_factory=lambda: MED_SURG_LABELS)
    emergency: Mapping[str, str] = field(default_factory=lambda: EMERGENCY_LABELS)
    gastro: Mapping[str, str] = field(default_factory=lambda: GASTRO_LABELS)
    imaging: Mapping[str, Mapping[str, str]] = field(default_factory=lambda: IMAGING_LABELS)
    pacu: tuple[tuple[str, str], ...] = PACU_RULES
    sterile: tuple[tuple[str, str], ...] = STERILE_RULES

    def department_names(self) -> list[str]:
        """Every department that is listed by its full name."""
        listed = (self.surgery_pain, self.med_surg, self.emergency, self.gastro, *self.imaging.values())
        return sorted({name for names in listed for name in names})


LABELS = Labels()


@dataclass(frozen=True)
class PayCalendar:
    """Pay periods of ``period_days`` days from ``first_day`` through ``last_day``."""

    first_day: dt.date = dt.date(2023, 1, 1)
    last_day: dt.date = dt.date(2024, 6, 29)
    period_days: int = 14

    def pay_date(self, ts: Column | str, day_match: str = "day") -> Column:
        """Pay date of a timestamp: of its day, or (``'exact'``) only at midnight."""
        if day_match not in ("day", "exact"):
            raise ValueError(f"day_match must be 'day' or 'exact', not {day_match!r}")
        if isinstance(ts, str):
            q = f"`{ts}`"
            paid = pay_date_sql(f"CAST({q} AS DATE)", self.first_day, self.last_day, self.period_days)
            if day_match == "exact":
                return F.expr(f"CASE WHEN {q} = CAST(CAST({q} AS DATE) AS TIMESTAMP_NTZ) THEN {paid} END")
            return F.expr(paid)
        pd_ = pay_date(to_day(ts), self.first_day, self.last_day, self.period_days)
        if day_match == "exact":
            return F.when(is_midnight(ts), pd_)
        if day_match != "day":
            raise ValueError(f"day_match must be 'day' or 'exact', not {day_match!r}")
        return pd_


PAY_CALENDAR = PayCalendar()


def _c(name: str) -> Column:
    return F.col(name)


def _dept(departments: DataFrame) -> DataFrame:
    return departments.select(_c("department_id").alias("_dept_id"), _c("department_name").alias("_dept_name"))


def _driver(df: DataFrame, target: Column) -> DataFrame:
    """Groups a driver's rows by location and pay date into the driver columns."""
    return df.groupBy("location_id", "pay_date", "location_name").agg(
        target.cast("bigint").alias("target_events")
    ).withColumn("labor_target", F.lit(None).cast(MONEY))


# ----------------------------------------------------------------- case drivers
def _posted_cases(cases: DataFrame, departments: DataFrame) -> DataFrame:
    d = _dept(departments)
    posted = cases.where(norm_eq("log_status", "Posted")).select("case_id", "location_id", "service_ts")
    return posted.join(d, posted["location_id"] == d["_dept_id"], "left")


def surgery_pain_cases(
    cases: DataFrame, departments: DataFrame, calendar: PayCalendar = PAY_CALENDAR, labels: Mapping[str, str] = SURGERY_PAIN_LABELS
) -> DataFrame:
    x = _posted_cases(cases, departments).select(
        "location_id", "case_id",
        calendar.pay_date("service_ts").alias("pay_date"),
        label_exact("_dept_name", labels).alias("location_name"),
    )
    return _driver(x, F.count_distinct("case_id"))


def pacu_cases(
    cases: DataFrame, departments: DataFrame, calendar: PayCalendar = PAY_CALENDAR, day_match: str = "exact",
    labels: tuple[tuple[str, str], ...] = PACU_RULES,
) -> DataFrame:
    """Posted cases at midnight of a paid day, or at any hour of it; unknown sites keep a NULL label."""
    x = _posted_cases(cases, departments).select(
        "location_id", "case_id",
        calendar.pay_date("service_ts", day_match).alias("pay_date"),
        label_like("_dept_name", labels).alias("location_name"),
    ).where(_c("pay_date").isNotNull())
    return _driver(x, F.count_distinct("case_id"))


def sterile_processing_cases(
    cases: DataFrame, departments: DataFrame, calendar: PayCalendar = PAY_CALENDAR,
    labels: tuple[tuple[str, str], ...] = STERILE_RULES,
) -> DataFrame:
    """Posted cases at the listed sites only."""
    site = reduce(lambda a, b: a | b, [contains("_dept_name", s) for s, _ in labels])
    x = _posted_cases(cases, departments).where(site).select(
        "location_id", "case_id",
        calendar.pay_date("service_ts").alias("pay_date"),
        label_like("_dept_name", labels).alias("location_name"),
    )
    return _driver(x, F.count_distinct("case_id"))


# ------------------------------------------------------------- movement drivers
def qualifying_events(
    events: DataFrame, accounts: DataFrame, types: tuple[int, ...], facilities: tuple[int, ...] = QUALIFYING_FACILITIES
) -> DataFrame:
    """Events of ``types`` whose encounter has an account discharged from ``facilities``.

    A semi join: an encounter with several such accounts still yields each
    event once.
    """
    visits = accounts.where(_c("discharge_facility_id").isin(list(facilities))).select(
        _c("visit_id").alias("_visit_id")
    )
    ev = events.where(_c("event_type").isin(list(types))).select(
        "event_id", "encounter_id", "event_type", "event_ts", "department_id"
    )
    return ev.join(visits, ev["encounter_id"] == visits["_visit_id"], "left_semi")


def med_surg_transfers(
    events: DataFrame, accounts: DataFrame, departments: DataFrame, calendar: PayCalendar = PAY_CALENDAR,
    count: str = "exact", labels: Mapping[str, str] = MED_SURG_LABELS, facilities: tuple[int, ...] = QUALIFYING_FACILITIES,
) -> DataFrame:
    """Transfers in; emergency departments pool under a NULL location, not removed."""
    d = _dept(departments).where(_c("_dept_name").isNotNull() & ~contains("_dept_name", "emergency"))
    ev = qualifying_events(events, accounts, (3,), facilities)
    x = ev.join(d, ev["department_id"] == d["_dept_id"], "left").select(
        _c("_dept_id").alias("location_id"),
        "event_id",
        calendar.pay_date("event_ts").alias("pay_date"),
        label_exact("_dept_name", labels).alias("location_name"),
    )
    target = (
        F.count_distinct("event_id") if count == "exact" else F.hll_sketch_estimate(F.hll_sketch_agg("event_id", 14))
    )
    return _driver(x, target)


def _arrivals(
    events: DataFrame, accounts: DataFrame, departments: DataFrame, name_test: Column, labels: Mapping[str, str],
    calendar: PayCalendar, day_match: str, facilities: tuple[int, ...],
) -> DataFrame:
    d = _dept(departments).where(name_test)
    ev = qualifying_events(events, accounts, (1, 3), facilities)
    x = ev.join(d, ev["department_id"] == d["_dept_id"], "inner").select(
        _c("department_id").alias("location_id"),
        "event_id",
        calendar.pay_date("event_ts", day_match).alias("pay_date"),
        label_exact("_dept_name", labels).alias("location_name"),
    )
    return _driver(x, F.count_distinct("event_id"))


def emergency_arrivals(
    events: DataFrame, accounts: DataFrame, departments: DataFrame, calendar: PayCalendar = PAY_CALENDAR,
    day_match: str = "exact", labels: Mapping[str, str] = EMERGENCY_LABELS, facilities: tuple[int, ...] = QUALIFYING_FACILITIES,
) -> DataFrame:
    return _arrivals(events, accounts, departments, ends_with("_dept_name", "emergency"), labels, calendar, day_match, facilities)


def gastro_arrivals(
    events: DataFrame, accounts: DataFrame, departments: DataFrame, calendar: PayCalendar = PAY_CALENDAR,
    day_match: str = "exact", labels: Mapping[str, str] = GASTRO_LABELS, facilities: tuple[int, ...] = QUALIFYING_FACILITIES,
) -> DataFrame:
    test = matches("_dept_name", include=("end",), exclude=("NRH",))
    return _arrivals(events, accounts, departments, test, labels, calendar, day_match, facilities)


# --------------------------------------------------------------- charge drivers
def billable_charges(charges: DataFrame, since: dt.date = CHARGES_SINCE) -> DataFrame:
    """Hospital-billed active charges served on or after ``since``."""
    return charges.where(
        norm_eq("billing_type", "HB")
        & norm_eq("txn_type", "Charge")
        & norm_eq("status", "Active")
        & (_c("service_ts") >= F.lit(since).cast("timestamp_ntz"))
    )


def imaging_units(
    charges: DataFrame, departments: DataFrame, flag: str, calendar: PayCalendar = PAY_CALENDAR,
    since: dt.date = CHARGES_SINCE, labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Units of billable charges whose ``flag`` is 'Yes' ('Y' does not count)."""
    d = _dept(departments)
    ch = billable_charges(charges, since).where(norm_eq(flag, "Yes")).select("department_id", "service_ts", "units")
    x = ch.join(d, ch["department_id"] == d["_dept_id"], "left").select(
        _c("department_id").alias("location_id"),
        "units",
        calendar.pay_date("service_ts").alias("pay_date"),
        label_exact("_dept_name", IMAGING_LABELS[flag] if labels is None else labels).alias("location_name"),
    )
    return _driver(x, F.sum("units"))


# ------------------------------------------------------------------ allocation
def _branches(df: DataFrame, keep: list[str], branches: list[tuple[str, Column, Column, Column, Column]]) -> DataFrame:
    """Explodes each row into the driver branches it feeds.

    A branch is (driver, test, location id, pay date, label); a row appears
    once in every branch whose test it passes.
    """
    arr = F.array(*[
        F.struct(F.lit(name).alias("driver"), test.alias("keep"), loc.alias("location_id"), pay.alias("pay_date"),
                 label.alias("location_name"))
        for name, test, loc, pay, label in branches
    ])
    kept = F.filter(arr, lambda b: F.coalesce(b["keep"], F.lit(False)))
    return df.select(*keep, F.explode(kept).alias("_b")).select(
        *keep, "_b.driver", "_b.location_id", "_b.pay_date", "_b.location_name"
    )


def _fused(df: DataFrame, target: Column) -> DataFrame:
    return (
        df.groupBy("driver", "location_id", "pay_date", "location_name")
        .agg(target.cast("bigint").alias("target_events"))
        .withColumn("labor_target", F.lit(None).cast(MONEY))
        .drop("driver")
    )


def case_drivers(
    cases: DataFrame, departments: DataFrame, calendar: PayCalendar = PAY_CALENDAR, day_match: str = "exact",
    labels: Labels = LABELS,
) -> DataFrame:
    """The surgery/pain, PACU and sterile processing drivers from one scan of cases."""
    x = _posted_cases(cases, departments)
    day_pay = calendar.pay_date("service_ts")
    matched_pay = calendar.pay_date("service_ts", day_match)
    site = reduce(lambda a, b: a | b, [contains("_dept_name", s) for s, _ in labels.sterile])
    rows = _branches(x.withColumnRenamed("location_id", "_loc"), ["case_id"], [
        ("surgery_pain", F.lit(True), _c("_loc"), day_pay, label_exact("_dept_name", labels.surgery_pain)),
        ("pacu", matched_pay.isNotNull(), _c("_loc"), matched_pay, label_like("_dept_name", labels.pacu)),
        ("sterile", site, _c("_loc"), day_pay, label_like("_dept_name", labels.sterile)),
    ])
    return _fused(rows, F.count_distinct("case_id"))


def movement_drivers(
    events: DataFrame, accounts: DataFrame, departments: DataFrame, calendar: PayCalendar = PAY_CALENDAR,
    day_match: str = "exact", labels: Labels = LABELS, facilities: tuple[int, ...] = QUALIFYING_FACILITIES,
) -> DataFrame:
    """The med-surg, emergency and gastro drivers from one scan of qualifying events."""
    d = _dept(departments)
    ev = qualifying_events(events, accounts, (1, 3), facilities)
    x = ev.join(d, ev["department_id"] == d["_dept_id"], "left")
    name = _c("_dept_name")
    non_emergency = name.isNotNull() & ~contains(name, "emergency")
    med_surg_loc = F.when(non_emergency, _c("_dept_id"))
    day_pay = calendar.pay_date("event_ts")
    matched_pay = calendar.pay_date("event_ts", day_match)
    rows = _branches(x, ["event_id"], [
        ("med_surg", _c("event_type") == 3, med_surg_loc, day_pay,
         label_exact(F.when(non_emergency, name), labels.med_surg)),
        ("emergency", ends_with(name, "emergency"), _c("department_id"), matched_pay,
         label_exact(name, labels.emergency)),
        ("gastro", matches(name, include=("end",), exclude=("NRH",)), _c("department_id"), matched_pay,
         label_exact(name, labels.gastro)),
    ])
    return _fused(rows, F.count_distinct("event_id"))


def charge_drivers(
    charges: DataFrame, departments: DataFrame, calendar: PayCalendar = PAY_CALENDAR, since: dt.date = CHARGES_SINCE,
    labels: Labels = LABELS,
) -> DataFrame:
    """The three imaging drivers from one scan of charges (two flags count twice)."""
    d = _dept(departments)
    flagged = reduce(lambda a, b: a | b, [norm_eq(flag, "Yes") for flag in labels.imaging])
    ch = billable_charges(charges, since).where(flagged).select("department_id", "service_ts", "units", *labels.imaging)
    x = ch.join(d, ch["department_id"] == d["_dept_id"], "left")
    day_pay = calendar.pay_date("service_ts")
    rows = _branches(x, ["units"], [
        (flag, norm_eq(flag, "Yes"), _c("department_id"), day_pay, label_exact("_dept_name", names))
        for flag, names in labels.imaging.items()
    ])
    return _fused(rows, F.sum("units"))


def drivers(
    cases: DataFrame, events: DataFrame, accounts: DataFrame, charges: DataFrame, departments: DataFrame,
    calendar: PayCalendar = PAY_CALENDAR, day_match: str = "exact", labels: Labels = LABELS,
    facilities: tuple[int, ...] = QUALIFYING_FACILITIES,
) -> list[DataFrame]:
    """All nine drivers: one scan and one grouped count of each activity fact."""
    return [
        case_drivers(cases, departments, calendar, day_match, labels),
        movement_drivers(events, accounts, departments, calendar, day_match, labels, facilities),
        charge_drivers(charges, departments, calendar, labels=labels),
    ]


def labor_rates(lookups: DataFrame) -> DataFrame:
    """Hours per event keyed by the normalised labor label."""
    return code_set(lookups, "labor_rate").select(norm("code").alias("_rate_key"), _c("amount").alias("_rate"))


def apply_labor_rates(activity: DataFrame, lookups: DataFrame) -> DataFrame:
    """Prices driver rows: hours = events x the label's rate, NULL without a rate.

    Rows without a pay date are dropped; the location id is not output and
    rows are not re-aggregated, so a label can repeat per pay date.
    """
    rates = labor_rates(lookups)
    x = activity.where(_c("pay_date").isNotNull())
    x = x.join(rates, norm("location_name") == rates["_rate_key"], "left")
    return x.select(
        "pay_date",
        "location_name",
        "target_events",
        _c("labor_target").cast(MONEY),
        (_c("target_events") * _c("_rate")).cast(MONEY).alias("stats_hours"),
    )


def labor_allocation(
    cases: DataFrame, events: DataFrame, accounts: DataFrame, charges: DataFrame, departments: DataFrame,
    lookups: DataFrame, calendar: PayCalendar = PAY_CALENDAR, day_match: str = "exact", labels: Labels = LABELS,
    facilities: tuple[int, ...] = QUALIFYING_FACILITIES,
) -> DataFrame:
    """All drivers with their hours; ``day_match`` is for arrivals and post-anaesthesia cases."""
    counted = drivers(cases, events, accounts, charges, departments, calendar, day_match, labels, facilities)
    return apply_labor_rates(stack(*counted), lookups)


def unlabelled_activity(activity: DataFrame, departments: DataFrame, labels: Labels = LABELS) -> DataFrame:
    """Counted activity of locations without a label, each with the listed department that is spelt most alike.

    Only listed names of the same site are compared: those that start with the
    department's site code.
    """
    lost = activity.where("pay_date is not null and location_id is not null and location_name is null")
    lost = lost.groupBy("location_id").agg(F.coalesce(F.sum("target_events"), F.lit(0)).cast("bigint").alias("target_events"))
    named = lost.join(departments.select("department_id", "department_name", "site_code"), _c("location_id") == _c("department_id"), "left")
    listed = F.filter(F.lit(labels.department_names()), lambda n: norm(n).startswith(norm("site_code")))
    alike = F.transform(listed, lambda n: F.struct(F.levenshtein(norm(n), norm("department_name")).alias("distance"), n.alias("name")))
    best = F.when(_c("department_name").isNotNull(), F.array_min(alike))
    return named.withColumn("best", best).select(
        "location_id", "department_name", "target_events", _c("best.name").alias("suggested_name"), "best.distance"
    )


def hours_by_pay_period(allocation: DataFrame) -> DataFrame:
    """One row per pay date and label, summing the allocation's branches."""
    return (
        allocation.where(_c("location_name").isNotNull())
        .groupBy("pay_date", "location_name")
        .agg(
            F.sum("target_events").cast("bigint").alias("target_events"),
            F.sum("stats_hours").cast(MONEY).alias("stats_hours"),
            F.count(F.lit(1)).alias("branches"),
        )
    )


def hours_period_change(by_period: DataFrame, period_days: int = 14) -> DataFrame:
    """Hours against the same label one pay period earlier (an equi-join on the prior date)."""
    cur = by_period.select("location_name", "pay_date", "stats_hours")
    prior = by_period.select(
        _c("location_name").alias("_pl"),
        F.date_add("pay_date", period_days).alias("_pd"),
        _c("stats_hours").alias("prior_hours"),
    )
    x = cur.join(prior, (cur["location_name"] == prior["_pl"]) & (cur["pay_date"] == prior["_pd"]), "left")
    return x.select(
        "location_name", "pay_date", "stats_hours", "prior_hours",
        (_c("stats_hours") - _c("prior_hours")).cast(MONEY).alias("hours_change"),
    )


def midnight_undercount(
    cases: DataFrame, events: DataFrame, accounts: DataFrame, departments: DataFrame, lookups: DataFrame,
    calendar: PayCalendar = PAY_CALENDAR, facilities: tuple[int, ...] = QUALIFYING_FACILITIES, labels: Labels = LABELS,
) -> DataFrame:
    """Arrivals and post-anaesthesia cases at any hour against those at midnight, with the hours that differ."""

    def counted(day_match: str, column: str) -> DataFrame:
        rows = stack(
            emergency_arrivals(events, accounts, departments, calendar, day_match, labels.emergency, facilities),
            gastro_arrivals(events, accounts, departments, calendar, day_match, labels.gastro, facilities),
            pacu_cases(cases, departments, calendar, day_match, labels.pacu),
        )
        return rows.where("pay_date is not null and location_name is not null").select(
            "pay_date", "location_name", _c("target_events").alias(column)
        )

    both = counted("day", "all_events").unionByName(counted("exact", "counted_events"), allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    sums = both.groupBy("pay_date", "location_name").agg(total("all_events"), total("counted_events"))
    priced = sums.join(labor_rates(lookups), norm("location_name") == _c("_rate_key"), "left")
    missed = (_c("all_events") - _c("counted_events")) * _c("_rate")
    return priced.select("pay_date", "location_name", "all_events", "counted_events", missed.cast(MONEY).alias("missed_hours"))


WORKED_CODES = ("Regular", "Overtime")


def checked_timecards(timecards: DataFrame) -> DataFrame:
    """Each timecard once, with its pay date as ``paid`` and the ``reasons`` why it cannot be placed."""
    text = _c("pay_date")
    paid = F.when(text.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), us_date(text))
    cards = timecards.dropDuplicates(["timecard_id"]).withColumn("paid", paid)
    reasons = F.array(F.when(_c("paid").isNull(), F.lit("bad_pay_date")), F.when(_c("labor_label").isNull(), F.lit("no_label")))
    return cards.withColumn("reasons", F.array_compact(reasons))


def hours_worked(by_period: DataFrame, cards: DataFrame) -> DataFrame:
    """Expected hours per pay date and label beside the hours on :func:`checked_timecards`."""
    done = cards.where((F.size("reasons") == 0) & norm_in("pay_code", WORKED_CODES)).select(
        _c("paid").alias("pay_date"), norm("labor_label").alias("location_name"), _c("hours").alias("worked_hours")
    )
    due = by_period.select("pay_date", norm("location_name").alias("location_name"), _c("stats_hours").alias("expected_hours"))
    sums = due.unionByName(done, allowMissingColumns=True).groupBy("pay_date", "location_name").agg(
        F.sum("expected_hours").cast(MONEY).alias("expected_hours"), F.sum("worked_hours").cast(MONEY).alias("worked_hours")
    )
    ratio = F.when(_c("expected_hours") != 0, _c("worked_hours").cast("double") / _c("expected_hours").cast("double"))
    return sums.select(
        "*", (_c("worked_hours") - _c("expected_hours")).cast(MONEY).alias("variance"), ratio.alias("worked_ratio")
    )


def charge_units_by_modality_month(charges: DataFrame, since: dt.date = CHARGES_SINCE) -> DataFrame:
    """Monthly units per modality; a charge with two flags counts for both."""
    flags = [("ct", "is_ct"), ("mri", "is_mri"), ("ultrasound", "is_ultrasound")]
    x = billable_charges(charges, since).select(
        F.trunc("service_ts", "month").alias("service_month"),
        "units",
        F.explode(F.array(*[F.when(norm_eq(col, "Yes"), F.lit(name)) for name, col in flags])).alias("modality"),
    ).where(_c("modality").isNotNull())
    return x.groupBy("service_month", "modality").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("charge_rows"),
    )


def case_volume_by_location_day(cases: DataFrame) -> DataFrame:
    posted = cases.where(norm_eq("log_status", "Posted"))
    return posted.groupBy("location_id", to_day("service_ts").alias("service_date")).agg(
        F.count_distinct("case_id").alias("cases"),
        F.count_distinct(F.when(is_midnight("service_ts"), _c("case_id"))).alias("midnight_cases"),
    )


def midnight_event_share(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("department_id", "event_type")
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.count_distinct(F.when(is_midnight("event_ts"), _c("event_id"))).alias("midnight_events"),
        )
        .withColumn("share", _c("midnight_events").cast("double") / _c("events"))
    )


def hours_forecast(by_period: DataFrame, horizon: int = 4, half_life: float = 6.0, period_days: int = 14) -> DataFrame:
    """Trend of each label's hours, for the ``horizon`` pay dates after the latest one of all labels.

    A weighted least-squares line over the label's whole history, in which a
    period counts half as much as one ``half_life`` periods later and a period
    without hours counts as zero.  Forecasts are not negative.
    """
    hist = by_period.where(_c("stats_hours").isNotNull()).select(
        "location_name", "pay_date", _c("stats_hours").cast("double").alias("y")
    )
    last = F.broadcast(hist.agg(F.max("pay_date").alias("_last")))  # one row
    spans = hist.groupBy("location_name").agg(F.min("pay_date").alias("_first")).crossJoin(last)
    step = F.make_interval(days=F.lit(period_days))
    periods = spans.select("location_name", "_last", F.explode(F.sequence("_first", "_last", step)).alias("pay_date"))
    x = periods.join(hist, ["location_name", "pay_date"], "left").select(
        "location_name", "_last", F.coalesce("y", F.lit(0.0)).alias("y"),
        (F.datediff("pay_date", "_last") / period_days).cast("double").alias("x"),
    ).withColumn("w", F.pow(F.lit(0.5), -_c("x") / half_life))
    total = lambda value: F.sum(_c("w") * value)
    fit = x.groupBy("location_name", "_last").agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("sw"), total(_c("x")).alias("sx"), total(_c("y")).alias("sy"),
        total(_c("x") * _c("x")).alias("sxx"), total(_c("x") * _c("y")).alias("sxy"),
    )
    den = _c("sw") * _c("sxx") - _c("sx") * _c("sx")
    slope = F.when(_c("n") > 1, (_c("sw") * _c("sxy") - _c("sx") * _c("sy")) / den).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (_c("sy") - _c("slope") * _c("sx")) / _c("sw"))
    ahead = fit.select(
        "location_name", "_last", "slope", "intercept", "n", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k")
    )
    return ahead.select(
        "location_name",
        F.date_add("_last", _c("k") * period_days).alias("pay_date"),
        F.greatest(F.lit(0.0), _c("intercept") + _c("slope") * _c("k")).alias("forecast_hours"),
        _c("n").alias("basis_periods"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).  Pay calendar: 14-day periods from
# 2023-01-01 through 2024-06-29, paid on each period's last day.


def _pay_sql(day: str) -> str:
    return (
        f"(CASE WHEN {day} BETWEEN DATE '2023-01-01' AND DATE '2024-06-29' THEN DATE '2023-01-01' + "
        f"CAST(floor(datediff('day', DATE '2023-01-01', {day}) / 14) * 14 + 13 AS INTEGER) END)"
    )


def _midnight_sql(ts: str) -> str:
    return f"({ts} = CAST(CAST({ts} AS DATE) AS TIMESTAMP))"


def _label_sql(name: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN lower(rtrim({name})) = '{k.lower()}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {whens} END)"


def _like_sql(name: str, rules) -> str:
    whens = " ".join(f"WHEN lower({name}) LIKE '%{k.lower()}%' THEN '{v}'" for k, v in rules)
    return f"(CASE {whens} END)"


_POSTED = "lower(rtrim(c.log_status)) = 'posted'"
_QUALIFYING = (
    "e.encounter_id IN (SELECT visit_id FROM accounts WHERE discharge_facility_id IN (7100001, 7100002, 7100003))"
)
_DRIVER_TAIL = "CAST(NULL AS DECIMAL(18,2)) AS labor_target"

LABOR_SURGERY_PAIN_CASES_SQL = f"""
SELECT c.location_id, {_pay_sql('CAST(c.service_ts AS DATE)')} AS pay_date,
       {_label_sql('d.department_name', SURGERY_PAIN_LABELS)} AS location_name,
       count(DISTINCT c.case_id) AS target_events, {_DRIVER_TAIL}
FROM surgical_cases c LEFT JOIN departments d ON c.location_id = d.department_id
WHERE {_POSTED} GROUP BY 1, 2, 3
"""

LABOR_PACU_CASES_SQL = f"""
SELECT * FROM (
  SELECT c.location_id,
         CASE WHEN {_midnight_sql('c.service_ts')} THEN {_pay_sql('CAST(c.service_ts AS DATE)')} END AS pay_date,
         {_like_sql('d.department_name', PACU_RULES)} AS location_name,
         count(DISTINCT c.case_id) AS target_events, {_DRIVER_TAIL}
  FROM surgical_cases c LEFT JOIN departments d ON c.location_id = d.department_id
  WHERE {_POSTED} GROUP BY 1, 2, 3)
WHERE pay_date IS NOT NULL
"""

LABOR_STERILE_PROCESSING_CASES_SQL = f"""
SELECT c.location_id, {_pay_sql('CAST(c.service_ts AS DATE)')} AS pay_date,
       {_like_sql('d.department_name', STERILE_RULES)} AS location_name,
       count(DISTINCT c.case_id) AS target_events, {_DRIVER_TAIL}
FROM surgical_cases c LEFT JOIN departments d ON c.location_id = d.department_id
WHERE {_POSTED} AND (lower(d.department_name) LIKE '%nrh%' OR lower(d.department_name) LIKE '%srh%'
                     OR lower(d.department_name) LIKE '%erh%')
GROUP BY 1, 2, 3
"""

LABOR_MED_SURG_TRANSFERS_SQL = f"""
SELECT d.department_id AS location_id, {_pay_sql('CAST(e.event_ts AS DATE)')} AS pay_date,
       {_label_sql('d.department_name', MED_SURG_LABELS)} AS location_name,
       count(DISTINCT e.event_id) AS target_events, {_DRIVER_TAIL}
FROM adt_events e
LEFT JOIN departments d ON e.department_id = d.department_id
 AND d.department_name IS NOT NULL AND lower(d.department_name) NOT LIKE '%emergency%'
WHERE e.event_type = 3 AND {_QUALIFYING}
GROUP BY 1, 2, 3
"""

LABOR_EMERGENCY_ARRIVALS_SQL = f"""
SELECT e.department_id AS location_id,
       CASE WHEN {_midnight_sql('e.event_ts')} THEN {_pay_sql('CAST(e.event_ts AS DATE)')} END AS pay_date,
       {_label_sql('d.department_name', EMERGENCY_LABELS)} AS location_name,
       count(DISTINCT e.event_id) AS target_events, {_DRIVER_TAIL}
FROM adt_events e JOIN departments d ON e.department_id = d.department_id
WHERE e.event_type IN (1, 3) AND {_QUALIFYING} AND lower(rtrim(d.department_name)) LIKE '%emergency'
GROUP BY 1, 2, 3
"""

LABOR_GASTRO_ARRIVALS_SQL = f"""
SELECT e.department_id AS location_id,
       CASE WHEN {_midnight_sql('e.event_ts')} THEN {_pay_sql('CAST(e.event_ts AS DATE)')} END AS pay_date,
       {_label_sql('d.department_name', GASTRO_LABELS)} AS location_name,
       count(DISTINCT e.event_id) AS target_events, {_DRIVER_TAIL}
FROM adt_events e JOIN departments d ON e.department_id = d.department_id
WHERE e.event_type IN (1, 3) AND {_QUALIFYING}
  AND lower(d.department_name) LIKE '%end%' AND lower(d.department_name) NOT LIKE '%nrh%'
GROUP BY 1, 2, 3
"""


def _imaging_sql(flag: str) -> str:
    return f"""
SELECT c.department_id AS location_id, {_pay_sql('CAST(c.service_ts AS DATE)')} AS pay_date,
       {_label_sql('d.department_name', IMAGING_LABELS[flag])} AS location_name,
       CAST(sum(c.units) AS BIGINT) AS target_events, {_DRIVER_TAIL}
FROM charge_lines c LEFT JOIN departments d ON c.department_id = d.department_id
WHERE lower(rtrim(c.billing_type)) = 'hb' AND lower(rtrim(c.txn_type)) = 'charge'
  AND lower(rtrim(c.status)) = 'active' AND lower(rtrim(c.{flag})) = 'yes'
  AND c.service_ts >= TIMESTAMP '2023-01-01 00:00:00'
GROUP BY 1, 2, 3
"""


LABOR_CT_UNITS_SQL = _imaging_sql("is_ct")
LABOR_MRI_UNITS_SQL = _imaging_sql("is_mri")
LABOR_ULTRASOUND_UNITS_SQL = _imaging_sql("is_ultrasound")

LABOR_ALLOCATION_SQL = f"""
WITH drivers AS (
  {LABOR_SURGERY_PAIN_CASES_SQL} UNION ALL BY NAME {LABOR_MED_SURG_TRANSFERS_SQL}
  UNION ALL BY NAME {LABOR_EMERGENCY_ARRIVALS_SQL} UNION ALL BY NAME {LABOR_CT_UNITS_SQL}
  UNION ALL BY NAME {LABOR_MRI_UNITS_SQL} UNION ALL BY NAME {LABOR_ULTRASOUND_UNITS_SQL}
  UNION ALL BY NAME {LABOR_PACU_CASES_SQL} UNION ALL BY NAME {LABOR_STERILE_PROCESSING_CASES_SQL}
  UNION ALL BY NAME {LABOR_GASTRO_ARRIVALS_SQL}
)
SELECT a.pay_date, a.location_name, a.target_events, a.labor_target,
       CAST(a.target_events * r.amount AS DECIMAL(18,2)) AS stats_hours
FROM drivers a
LEFT JOIN (SELECT DISTINCT code_id, code, amount FROM code_lookups WHERE code_set = 'labor_rate') r
  ON lower(rtrim(a.location_name)) = lower(rtrim(r.code))
WHERE a.pay_date IS NOT NULL
"""

LABOR_HOURS_BY_PAY_PERIOD_SQL = f"""
SELECT pay_date, location_name, CAST(sum(target_events) AS BIGINT) AS target_events,
       CAST(sum(stats_hours) AS DECIMAL(18,2)) AS stats_hours, count(*) AS branches
FROM ({LABOR_ALLOCATION_SQL}) WHERE location_name IS NOT NULL GROUP BY 1, 2
"""

LABOR_HOURS_PERIOD_CHANGE_SQL = f"""
WITH p AS ({LABOR_HOURS_BY_PAY_PERIOD_SQL})
SELECT c.location_name, c.pay_date, c.stats_hours, b.stats_hours AS prior_hours,
       CAST(c.stats_hours - b.stats_hours AS DECIMAL(18,2)) AS hours_change
FROM p c LEFT JOIN p b ON b.location_name = c.location_name AND b.pay_date = c.pay_date - 14
"""

CHARGE_UNITS_BY_MODALITY_MONTH_SQL = """
SELECT service_month, modality, CAST(coalesce(sum(units), 0) AS BIGINT) AS units, count(*) AS charge_rows
FROM (
  SELECT CAST(date_trunc('month', service_ts) AS DATE) AS service_month, units, 'ct' AS modality
  FROM charge_lines WHERE lower(rtrim(is_ct)) = 'yes' AND {base}
  UNION ALL
  SELECT CAST(date_trunc('month', service_ts) AS DATE), units, 'mri' FROM charge_lines
  WHERE lower(rtrim(is_mri)) = 'yes' AND {base}
  UNION ALL
  SELECT CAST(date_trunc('month', service_ts) AS DATE), units, 'ultrasound' FROM charge_lines
  WHERE lower(rtrim(is_ultrasound)) = 'yes' AND {base})
GROUP BY 1, 2
""".format(
    base="lower(rtrim(billing_type)) = 'hb' AND lower(rtrim(txn_type)) = 'charge' "
    "AND lower(rtrim(status)) = 'active' AND service_ts >= TIMESTAMP '2023-01-01 00:00:00'"
)

CASE_VOLUME_BY_LOCATION_DAY_SQL = f"""
SELECT location_id, CAST(service_ts AS DATE) AS service_date, count(DISTINCT case_id) AS cases,
       count(DISTINCT CASE WHEN {_midnight_sql('service_ts')} THEN case_id END) AS midnight_cases
FROM surgical_cases c WHERE {_POSTED} GROUP BY 1, 2
"""

MIDNIGHT_EVENT_SHARE_SQL = f"""
SELECT department_id, event_type, count(DISTINCT event_id) AS events,
       count(DISTINCT CASE WHEN {_midnight_sql('event_ts')} THEN event_id END) AS midnight_events,
       count(DISTINCT CASE WHEN {_midnight_sql('event_ts')} THEN event_id END) / count(DISTINCT event_id) AS share
FROM adt_events GROUP BY 1, 2
"""


def _any_hour(sql: str, ts: str) -> str:
    return sql.replace(f"CASE WHEN {_midnight_sql(ts)} THEN", "CASE WHEN TRUE THEN").replace(f"AND {_midnight_sql(ts)}", "")


_EXACT = [(LABOR_EMERGENCY_ARRIVALS_SQL, "e.event_ts"), (LABOR_GASTRO_ARRIVALS_SQL, "e.event_ts"), (LABOR_PACU_CASES_SQL, "c.service_ts")]

LABOR_MIDNIGHT_UNDERCOUNT_SQL = f"""
WITH d AS ({" UNION ALL BY NAME ".join(_any_hour(*x) for x in _EXACT)}),
x AS ({" UNION ALL BY NAME ".join(sql for sql, _ in _EXACT)}),
a AS (SELECT pay_date, location_name, sum(target_events) AS n FROM d GROUP BY 1, 2),
c AS (SELECT pay_date, location_name, sum(target_events) AS n FROM x GROUP BY 1, 2)
SELECT a.pay_date, a.location_name, CAST(a.n AS BIGINT) AS all_events, CAST(coalesce(c.n, 0) AS BIGINT) AS counted_events,
       CAST((a.n - coalesce(c.n, 0)) * r.amount AS DECIMAL(18,2)) AS missed_hours
FROM a LEFT JOIN c USING (pay_date, location_name)
LEFT JOIN (SELECT DISTINCT code_id, code, amount FROM code_lookups WHERE code_set = 'labor_rate') r
  ON lower(rtrim(a.location_name)) = lower(rtrim(r.code))
WHERE a.pay_date IS NOT NULL AND a.location_name IS NOT NULL
"""

LABOR_HOURS_WORKED_SQL = f"""
WITH due AS (
  SELECT pay_date, lower(rtrim(location_name)) AS location_name, sum(stats_hours) AS hours FROM ({LABOR_HOURS_BY_PAY_PERIOD_SQL}) GROUP BY 1, 2),
cards AS (
  SELECT DISTINCT timecard_id, lower(rtrim(labor_label)) AS location_name, hours,
         CASE WHEN regexp_full_match(pay_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(pay_date, '%m/%d/%Y') AS DATE) END AS pay_date
  FROM timecards WHERE lower(rtrim(pay_code)) IN ('regular', 'overtime')),
done AS (SELECT pay_date, location_name, sum(hours) AS hours FROM cards WHERE pay_date IS NOT NULL AND location_name IS NOT NULL GROUP BY 1, 2)
SELECT pay_date, location_name, CAST(due.hours AS DECIMAL(18,2)) AS expected_hours, CAST(done.hours AS DECIMAL(18,2)) AS worked_hours,
       CAST(done.hours - due.hours AS DECIMAL(18,2)) AS variance,
       CASE WHEN due.hours <> 0 THEN CAST(done.hours AS DOUBLE) / CAST(due.hours AS DOUBLE) END AS worked_ratio
FROM due FULL JOIN done USING (pay_date, location_name)
"""

_LISTED_SQL = ", ".join(f"('{name}')" for name in LABELS.department_names())

LABOR_UNLABELLED_ACTIVITY_SQL = f"""
WITH lost AS (
  SELECT location_id, coalesce(sum(target_events), 0) AS target_events FROM (
    {" UNION ALL ".join(f"SELECT location_id, pay_date, location_name, target_events FROM ({sql})" for sql in (
        LABOR_SURGERY_PAIN_CASES_SQL, LABOR_PACU_CASES_SQL, LABOR_STERILE_PROCESSING_CASES_SQL, LABOR_MED_SURG_TRANSFERS_SQL,
        LABOR_EMERGENCY_ARRIVALS_SQL, LABOR_GASTRO_ARRIVALS_SQL, LABOR_CT_UNITS_SQL, LABOR_MRI_UNITS_SQL, LABOR_ULTRASOUND_UNITS_SQL,
    ))})
  WHERE pay_date IS NOT NULL AND location_id IS NOT NULL AND location_name IS NULL GROUP BY 1),
pairs AS (
  SELECT department_id, name, levenshtein(lower(rtrim(name)), lower(rtrim(department_name))) AS distance
  FROM departments, (VALUES {_LISTED_SQL}) listed(name)
  WHERE starts_with(lower(rtrim(name)), lower(rtrim(site_code)))
  QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY distance, name) = 1)
SELECT location_id, department_name, CAST(target_events AS BIGINT) AS target_events,
       CASE WHEN department_name IS NOT NULL THEN name END AS suggested_name, CAST(distance AS INTEGER) AS distance
FROM lost LEFT JOIN departments d ON location_id = d.department_id LEFT JOIN pairs p ON location_id = p.department_id
"""
