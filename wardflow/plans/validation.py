"""Data-quality checks of raw source feeds before the jobs use them.

Each check gives every row all the reasons that apply.  Exact copies are
counted, not enumerated: the feed is first grouped into distinct rows with a
``copies`` count (a partial aggregate, so even a group of copies holding a
third of the feed costs one row per task), row-level reasons are evaluated
once per distinct row, and the *repeat* reason applies to ``copies - 1`` of
them.  Flagged rows are kept apart in long form -- one row per distinct
source row and reason, with the number of source rows it stands for -- and
clean rows (no reason; one copy of repeated rows) go to the validated table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import bed_key, month_start, norm, to_day
from wardflow.operators.relational import stack
from wardflow.sources.tables import code_set

#: Expected ADT subtype per event type.
ADT_SUBTYPES = {1: "Admit", 2: "Discharge", 3: "Transfer", 4: "Transfer Out", 5: "LOA Out", 6: "LOA In"}


def _c(name: str) -> Column:
    return F.col(name)


def distinct_with_copies(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with the number of copies of each (``_copies``)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def flag_reasons(
    rows: DataFrame, columns: Sequence[str], reasons: Mapping[str, Column], repeat: str | None = "repeat"
) -> DataFrame:
    """Long form of the reasons of distinct rows: ``columns``, ``reason``, ``rows``."""
    items = [F.when(cond, F.struct(F.lit(name).alias("reason"), _c("_copies").alias("rows")))
             for name, cond in reasons.items()]
    if repeat:
        items.append(F.when(_c("_copies") > 1, F.struct(F.lit(repeat).alias("reason"),
                                                        (_c("_copies") - 1).alias("rows"))))
    long = rows.select(*columns, F.explode(F.array(*items)).alias("_r")).where(_c("_r").isNotNull())
    return long.select(*columns, _c("_r.reason").alias("reason"), _c("_r.rows").alias("rows"))


def clean_rows(rows: DataFrame, columns: Sequence[str], reasons: Mapping[str, Column]) -> DataFrame:
    """One copy of each distinct row that has no row-level reason."""
    any_reason = F.lit(False)
    for cond in reasons.values():
        any_reason = any_reason | F.coalesce(cond, F.lit(False))
    return rows.where(~any_reason).select(*columns)


def count_reasons(flagged: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    return flagged.groupBy(*by, "reason").agg(F.sum("rows").cast("bigint").alias("row_count"))


#: Feeds with the time a row is about and the time it was delivered.
FEED_TIMES = {
    "ar_snapshots": ("snapshot_date", "loaded_ts"), "charge_lines": ("service_ts", "posted_ts"),
    "surgical_cases": ("service_ts", "updated_ts"), "adt_events": ("event_ts", "recorded_ts"),
}


def delivery_lag(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Days from fact to delivery per feed and month of the fact, and the lookback that misses no row.

    Rows are first counted per month, delivery month and lag, so percentiles are exact
    and need only these counts.  A trailing load with ``lookback_months`` starts on the
    first of the month that many months and one before its own.
    """
    counted = []
    for feed, rows in feeds.items():
        fact, delivered = (_c(c).cast("date") for c in FEED_TIMES[feed])
        counted.append(rows.groupBy(
            F.lit(feed).alias("feed"), month_start(fact).alias("month"), F.datediff(delivered, fact).alias("lag"),
            F.months_between(month_start(delivered), month_start(fact)).cast("int").alias("months"),
        ).agg(F.count(F.lit(1)).alias("n")))
    place = Window.partitionBy("feed", "month")
    ranked = stack(*counted).withColumn("upto", F.sum("n").over(place.orderBy("lag"))).withColumn("all", F.sum("n").over(place))
    smallest = lambda percent: F.min(F.when(100 * _c("upto") >= percent * _c("all"), _c("lag")))
    return ranked.groupBy("feed", "month").agg(
        F.sum("n").alias("row_count"), smallest(50).alias("median_days"), smallest(99).alias("p99_days"), F.max("lag").alias("max_days"),
        F.greatest(F.max("months") - 1, F.lit(0)).alias("lookback_months"),
    )


# ------------------------------------------------------------------ AR snapshots
def ar_snapshot_checks(ar: DataFrame, providers: DataFrame, departments: DataFrame):
    """Distinct AR rows with their reasons: returns (rows, columns, reasons)."""
    cols = ar.columns
    g = distinct_with_copies(ar)
    key = g.groupBy("snapshot_date", "txn_id").agg(
        F.count(F.lit(1)).alias("_variants"), F.max("loaded_ts").alias("_latest")
    )
    prov = providers.select(_c("provider_id").alias("_pid")).distinct()
    dept = departments.select(_c("department_id").alias("_did")).distinct()
    x = (
        g.join(key, ["snapshot_date", "txn_id"])
        .join(prov, g["provider_id"] == prov["_pid"], "left")
        .join(dept, g["department_id"] == dept["_did"], "left")
    )
    reasons = {
        "null_amount": _c("amount").isNull(),
        "bad_age": _c("age_days").isNull() | (_c("age_days") < 0),
        "unknown_provider": _c("_pid").isNull(),
        "unknown_department": _c("department_id").isNotNull() & _c("_did").isNull(),
        "restated": (_c("_variants") > 1) & (_c("loaded_ts") < _c("_latest")),
    }
    return x, cols, reasons


def ar_snapshot_validation(ar: DataFrame, providers: DataFrame, departments: DataFrame):
    """(counts per snapshot date and reason, flagged rows, clean rows)."""
    x, cols, reasons = ar_snapshot_checks(ar, providers, departments)
    flagged = flag_reasons(x, cols, reasons)
    return count_reasons(flagged, ["snapshot_date"]), flagged, clean_rows(x, cols, reasons)


# ------------------------------------------------------------------ denial lines
def denial_line_validation(denials: DataFrame, lookups: DataFrame):
    cols = denials.columns
    g = distinct_with_copies(denials)
    codes = code_set(lookups, "denial_reason").select(_c("code_id").alias("_rid"))
    x = g.join(codes, g["reason_code_id"] == codes["_rid"], "left")
    reasons = {
        "unknown_reason": _c("_rid").isNull(),
        "null_payer": _c("payer_id").isNull(),
        "closed_without_date": _c("complete_date").isNull() & (F.lower(F.trim(_c("status"))) == "closed"),
        "dates_out_of_order": (_c("complete_date") < _c("post_date")) | (_c("post_date") < _c("charge_post_date")),
    }
    flagged = flag_reasons(x, cols, reasons)
    counts = count_reasons(flagged, [month_start("post_date").alias("post_month")])
    return counts, flagged, clean_rows(x, cols, reasons)


# -------------------------------------------------------------------- ADT feed
def adt_event_validation(events: DataFrame, departments: DataFrame):
    """Daily counts per source; flagged rows carry the failed check's name."""
    cols = events.columns
    g = distinct_with_copies(events)
    dept = departments.select(_c("department_id").alias("_did")).distinct()
    x = g.join(dept, g["department_id"] == dept["_did"], "left")
    known = norm("event_subtype").isin([s.lower() for s in ADT_SUBTYPES.values()])
    expected = F.create_map(*[a for t, s in ADT_SUBTYPES.items() for a in (F.lit(t), F.lit(s.lower()))])
    reasons = {
        "unknown_subtype": ~F.coalesce(known, F.lit(False)),
        "type_mismatch": F.coalesce(known, F.lit(False))
        & ~F.coalesce(norm("event_subtype") == expected[_c("event_type")], F.lit(False)),
        "unknown_department": _c("_did").isNull(),
        "late_rows": _c("recorded_ts") > _c("event_ts") + F.expr("INTERVAL 24 HOURS"),
    }
    flagged = flag_reasons(x, cols, reasons, repeat="repeated_rows")
    by = ["source_id", to_day("event_ts").alias("event_date")]
    per = x.groupBy(*by).agg(F.sum("_copies").alias("row_count"))
    counts = flagged.groupBy("source_id", to_day("event_ts").alias("event_date")).pivot(
        "reason", ["repeated_rows", *reasons]
    ).agg(F.sum("rows"))
    out = per.join(counts, ["source_id", "event_date"], "left")
    return out.select(
        "source_id", "event_date", "row_count",
        *[F.coalesce(_c(r), F.lit(0)).cast("bigint").alias(r) for r in ["repeated_rows", *reasons]],
    ), flagged


# ------------------------------------------------------------------ bed census
def bed_census_validation(census: DataFrame, rooms: DataFrame, accounts: DataFrame) -> DataFrame:
    g = distinct_with_copies(census).withColumn("_key", bed_key("room_code", "bed_code"))
    names = rooms.where(_c("room_name").isNotNull()).select(norm("room_name").alias("_rk")).distinct()
    visits = accounts.select(_c("visit_id").alias("_av")).where(_c("_av").isNotNull()).distinct()
    x = g.join(names, g["_key"] == names["_rk"], "left").join(visits, g["visit_id"] == visits["_av"], "left")
    day = to_day("census_ts").alias("census_date")
    per = x.groupBy(day).agg(
        F.sum("_copies").alias("row_count"),
        F.sum(_c("_copies") - 1).alias("repeated_rows"),
        F.sum(F.when(_c("_rk").isNull(), _c("_copies")).otherwise(0)).alias("unmatched_rows"),
        F.sum(F.when(_c("visit_id").isNull(), _c("_copies")).otherwise(0)).alias("null_visit_rows"),
        F.sum(F.when(_c("visit_id").isNotNull() & _c("_av").isNull(), _c("_copies")).otherwise(0)).alias(
            "no_account_rows"
        ),
    )
    multi = (
        g.where(_c("visit_id").isNotNull())
        .groupBy(to_day("census_ts").alias("census_date"), "_key")
        .agg(F.count_distinct("visit_id").alias("_visits"))
        .where(_c("_visits") >= 2)
        .groupBy("census_date")
        .agg(F.count(F.lit(1)).alias("multi_visit_beds"))
    )
    return per.join(multi, "census_date", "left").select(
        "census_date",
        *[_c(c).cast("bigint").alias(c) for c in
          ("row_count", "repeated_rows", "unmatched_rows", "null_visit_rows", "no_account_rows")],
        F.coalesce(_c("multi_visit_beds"), F.lit(0)).cast("bigint").alias("multi_visit_beds"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

AR_SNAPSHOT_VALIDATION_SQL = """
WITH g AS (SELECT *, count(*) AS copies FROM ar_snapshots GROUP BY ALL),
k AS (SELECT snapshot_date, txn_id, count(*) AS variants, max(loaded_ts) AS latest FROM g GROUP BY 1, 2),
x AS (SELECT g.*, k.variants, k.latest,
             g.provider_id IN (SELECT provider_id FROM providers) AS known_provider,
             g.department_id IN (SELECT department_id FROM departments) AS known_department
      FROM g JOIN k USING (snapshot_date, txn_id)),
r AS (
  SELECT snapshot_date, 'null_amount' AS reason, copies AS n FROM x WHERE amount IS NULL
  UNION ALL SELECT snapshot_date, 'bad_age', copies FROM x WHERE age_days IS NULL OR age_days < 0
  UNION ALL SELECT snapshot_date, 'unknown_provider', copies FROM x
    WHERE provider_id IS NULL OR NOT coalesce(known_provider, FALSE)
  UNION ALL SELECT snapshot_date, 'unknown_department', copies FROM x
    WHERE department_id IS NOT NULL AND NOT coalesce(known_department, FALSE)
  UNION ALL SELECT snapshot_date, 'repeat', copies - 1 FROM x WHERE copies > 1
  UNION ALL SELECT snapshot_date, 'restated', copies FROM x WHERE variants > 1 AND loaded_ts < latest)
SELECT snapshot_date, reason, CAST(sum(n) AS BIGINT) AS row_count FROM r GROUP BY 1, 2
"""

DENIAL_LINE_VALIDATION_SQL = """
WITH g AS (SELECT *, count(*) AS copies FROM denial_lines GROUP BY ALL),
x AS (SELECT g.*, CAST(date_trunc('month', post_date) AS DATE) AS post_month,
             reason_code_id IN (SELECT code_id FROM code_lookups WHERE code_set = 'denial_reason') AS known
      FROM g),
r AS (
  SELECT post_month, 'repeat' AS reason, copies - 1 AS n FROM x WHERE copies > 1
  UNION ALL SELECT post_month, 'unknown_reason', copies FROM x WHERE reason_code_id IS NULL OR NOT coalesce(known, FALSE)
  UNION ALL SELECT post_month, 'null_payer', copies FROM x WHERE payer_id IS NULL
  UNION ALL SELECT post_month, 'closed_without_date', copies FROM x
    WHERE complete_date IS NULL AND lower(trim(status)) = 'closed'
  UNION ALL SELECT post_month, 'dates_out_of_order', copies FROM x
    WHERE complete_date < post_date OR post_date < charge_post_date)
SELECT post_month, reason, CAST(sum(n) AS BIGINT) AS row_count FROM r GROUP BY 1, 2
"""

ADT_EVENT_VALIDATION_SQL = """
WITH x AS (
  SELECT *, lower(rtrim(event_subtype)) AS st,
         CASE event_type WHEN 1 THEN 'admit' WHEN 2 THEN 'discharge' WHEN 3 THEN 'transfer'
              WHEN 4 THEN 'transfer out' WHEN 5 THEN 'loa out' WHEN 6 THEN 'loa in' END AS expected,
         department_id IN (SELECT department_id FROM departments) AS known_department
  FROM adt_events)
SELECT source_id, CAST(event_ts AS DATE) AS event_date, count(*) AS row_count,
       count(*) - count(DISTINCT event_id) AS repeated_rows,
       count(*) FILTER (WHERE st IS NULL OR st NOT IN ('admit', 'discharge', 'transfer', 'transfer out', 'loa out',
                                                       'loa in')) AS unknown_subtype,
       count(*) FILTER (WHERE st IN ('admit', 'discharge', 'transfer', 'transfer out', 'loa out', 'loa in')
                          AND st IS DISTINCT FROM expected) AS type_mismatch,
       count(*) FILTER (WHERE department_id IS NULL OR NOT coalesce(known_department, FALSE)) AS unknown_department,
       count(*) FILTER (WHERE recorded_ts > event_ts + INTERVAL 24 HOUR) AS late_rows
FROM x GROUP BY 1, 2
"""

BED_CENSUS_VALIDATION_SQL = """
WITH g AS (SELECT *, count(*) AS copies FROM bed_census GROUP BY ALL),
x AS (SELECT g.*, lower(rtrim(room_code || '|' || bed_code)) AS k,
             lower(rtrim(room_code || '|' || bed_code)) IN (SELECT lower(rtrim(room_name)) FROM rooms
                                                            WHERE room_name IS NOT NULL) AS matched,
             visit_id IN (SELECT visit_id FROM accounts WHERE visit_id IS NOT NULL) AS has_account
      FROM g),
m AS (SELECT d, count(*) AS beds FROM (
        SELECT CAST(census_ts AS DATE) AS d, k FROM x WHERE visit_id IS NOT NULL
        GROUP BY 1, 2 HAVING count(DISTINCT visit_id) >= 2) GROUP BY 1)
SELECT CAST(census_ts AS DATE) AS census_date, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE NOT coalesce(matched, FALSE)), 0) AS BIGINT) AS unmatched_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE visit_id IS NULL), 0) AS BIGINT) AS null_visit_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE visit_id IS NOT NULL AND NOT coalesce(has_account, FALSE)), 0)
            AS BIGINT) AS no_account_rows,
       CAST(coalesce(max(m.beds), 0) AS BIGINT) AS multi_visit_beds
FROM x LEFT JOIN m ON m.d = CAST(x.census_ts AS DATE)
GROUP BY 1
"""

FEED_DELIVERY_LAG_SQL = f"""
WITH r AS ({" UNION ALL ".join(
    f"SELECT '{feed}' AS feed, CAST({fact} AS DATE) AS f, CAST({delivered} AS DATE) AS d FROM {feed}"
    for feed, (fact, delivered) in FEED_TIMES.items())})
SELECT feed, CAST(date_trunc('month', f) AS DATE) AS month, count(*) AS row_count,
       CAST(quantile_disc(d - f, 0.5) AS INTEGER) AS median_days, CAST(quantile_disc(d - f, 0.99) AS INTEGER) AS p99_days,
       CAST(max(d - f) AS INTEGER) AS max_days, CAST(greatest(max(datediff('month', f, d)) - 1, 0) AS INTEGER) AS lookback_months
FROM r GROUP BY 1, 2
"""
