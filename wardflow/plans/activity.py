"""What patients and departments did, joined from movements, the bed census and surgical cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import norm_eq, to_day
from wardflow.plans.census import OCCUPANCY_CTES, matched_feed
from wardflow.plans.encounters import DEPARTMENT_STAYS_SQL, LOA_EPISODES_SQL, department_stays, loa_episodes
from wardflow.plans.labor import PAY_CALENDAR, PayCalendar


def _c(name: str) -> Column:
    return F.col(name)


def visit_history(events: DataFrame, census: DataFrame, rooms: DataFrame, cases: DataFrame) -> DataFrame:
    """One row per visit: its path through departments, hours there and on leave, days in a bed, and surgeries.

    Cases know their patient but not the visit, so they are matched by patient and day.
    """
    seen = events.groupBy("encounter_id").agg(
        F.min("patient_id").alias("patient_id"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    place = F.struct("start_ts", "start_event_id", "department_id")
    stays = department_stays(events).groupBy("encounter_id").agg(
        F.transform(F.array_sort(F.collect_list(place)), lambda s: s["department_id"]).alias("departments"), total("hours").alias("stay_hours")
    )
    leaves = loa_episodes(events).groupBy("encounter_id").agg(total("hours").alias("leave_hours"))
    in_bed = matched_feed(census, rooms).where("location_id is not null").groupBy(_c("visit_id").alias("encounter_id")).agg(
        F.count_distinct("census_date").alias("bed_days")
    )
    posted = cases.where(norm_eq("log_status", "Posted")).select(
        "patient_id", "case_id", _c("service_ts").cast("date").alias("day")
    ).distinct()
    during = _c("day").between(_c("first_ts").cast("date"), _c("last_ts").cast("date"))
    operated = seen.join(posted, "patient_id").where(during).groupBy("encounter_id").agg(F.count_distinct("case_id").alias("surgeries"))
    whole = seen
    for part in (stays, leaves, in_bed, operated):
        whole = whole.join(part, "encounter_id", "left")
    return whole.select(
        "encounter_id", "patient_id", "first_ts", "last_ts", F.coalesce("departments", F.array().cast("array<bigint>")).alias("departments"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("stay_hours", "leave_hours")],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("bed_days", "surgeries")],
    )


def activity_by_grain(events: DataFrame, cases: DataFrame, calendar: PayCalendar = PAY_CALENDAR) -> DataFrame:
    """Distinct patients, cases and events per department by day, pay period and quarter.

    Distinct counts of days do not add up to those of longer periods.  Here every id
    is counted on the first of its days within a period, so one pass over each
    department's ids and days gives plain sums for all grains.
    """
    ids = lambda **kinds: F.array(*[F.struct(F.lit(k).alias("kind"), _c(c).alias("id")) for k, c in kinds.items()])
    moved = events.select("department_id", to_day("event_ts").alias("day"), F.inline(ids(patients="patient_id", events="event_id")))
    operated = cases.where(norm_eq("log_status", "Posted")).select(
        _c("location_id").alias("department_id"), to_day("service_ts").alias("day"), F.inline(ids(patients="patient_id", cases="case_id"))
    )
    days = moved.unionByName(operated).distinct()
    periods = lambda day: {
        "day": day, "pay_period": F.date_sub(calendar.pay_date(day.cast("timestamp_ntz")), calendar.period_days - 1), "quarter": F.trunc(day, "quarter")
    }
    before = F.lag("day").over(Window.partitionBy("department_id", "kind", "id").orderBy("day"))
    now, then = periods(_c("day")), periods(_c("before"))
    listed = days.withColumn("before", before).select("department_id", "kind", "id", F.inline(F.array(*[
        F.struct(F.lit(g).alias("grain"), now[g].alias("period_start"), (~now[g].eqNullSafe(then[g])).alias("first")) for g in now
    ]))).where("period_start is not null")
    counted = lambda kind: F.count(F.when((_c("kind") == kind) & _c("first"), _c("id"))).alias(kind)
    return listed.groupBy("grain", "period_start", "department_id").agg(*[counted(k) for k in ("patients", "cases", "events")])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the source tables.

VISIT_HISTORY_SQL = f"""
WITH {OCCUPANCY_CTES},
e AS (SELECT DISTINCT * FROM adt_events),
v AS (SELECT encounter_id, min(patient_id) AS patient_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts FROM e GROUP BY 1),
s AS (SELECT encounter_id, list(department_id ORDER BY start_ts, start_event_id) AS departments, sum(hours) AS hours
      FROM ({DEPARTMENT_STAYS_SQL}) GROUP BY 1),
l AS (SELECT encounter_id, sum(hours) AS hours FROM ({LOA_EPISODES_SQL}) GROUP BY 1),
b AS (SELECT visit_id, count(DISTINCT d) AS days FROM occ WHERE location_id IS NOT NULL GROUP BY 1),
c AS (SELECT encounter_id, count(DISTINCT case_id) AS n FROM v JOIN surgical_cases USING (patient_id)
      WHERE lower(rtrim(log_status)) = 'posted' AND CAST(service_ts AS DATE) BETWEEN CAST(first_ts AS DATE) AND CAST(last_ts AS DATE) GROUP BY 1)
SELECT v.*, coalesce(departments, []) AS departments, coalesce(s.hours, 0) AS stay_hours, coalesce(l.hours, 0) AS leave_hours,
       coalesce(b.days, 0) AS bed_days, coalesce(c.n, 0) AS surgeries
FROM v LEFT JOIN s USING (encounter_id) LEFT JOIN l USING (encounter_id) LEFT JOIN c USING (encounter_id)
LEFT JOIN b ON v.encounter_id = b.visit_id
"""

DEPARTMENT_ACTIVITY_BY_GRAIN_SQL = """
WITH a AS (
  SELECT department_id, CAST(event_ts AS DATE) AS d, patient_id, NULL AS case_id, event_id FROM adt_events
  UNION ALL
  SELECT location_id, CAST(service_ts AS DATE), patient_id, case_id, NULL FROM surgical_cases WHERE lower(rtrim(log_status)) = 'posted'),
g AS (
  SELECT 'day' AS grain, d AS period_start, * FROM a
  UNION ALL
  SELECT 'pay_period', DATE '2023-01-01' + CAST(floor(datediff('day', DATE '2023-01-01', d) / 14) * 14 AS INTEGER), *
  FROM a WHERE d BETWEEN DATE '2023-01-01' AND DATE '2024-06-29'
  UNION ALL
  SELECT 'quarter', CAST(date_trunc('quarter', d) AS DATE), * FROM a)
SELECT grain, period_start, department_id, count(DISTINCT patient_id) AS patients, count(DISTINCT case_id) AS cases,
       count(DISTINCT event_id) AS events
FROM g GROUP BY 1, 2, 3
"""
