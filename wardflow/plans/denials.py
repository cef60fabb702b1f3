"""Insurance denials: the conformed fact and the reports built on it.

The fact keeps one row per source denial row (no filter, no dedup), turns ids
into source-prefixed warehouse keys and adds the reason code and description
from the reason dimension.  The reports count each denial once: copies of a
source row share their ``denial_id``, so deduplicating a narrow projection on
``denial_id`` equals deduplicating whole rows without shuffling long text
columns.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import month_start, norm_eq, source_key
from wardflow.functions.dates import ts_literal
from wardflow.sources.tables import code_set

MONEY = "decimal(18,2)"
SOURCE_PREFIX = "5~"

#: Warehouse key column -> source id column; each key is ``prefix + id``.
PREFIXED_KEYS: tuple[tuple[str, str], ...] = (
    ("transaction_id", "payment_txn_id"),
    ("charge_id", "charge_txn_id"),
    ("procedure_id", "procedure_id"),
    ("patient_id", "patient_id"),
    ("location_id", "location_id"),
    ("department_id", "department_id"),
    ("billing_provider_id", "billing_provider_id"),
    ("service_provider_id", "service_provider_id"),
    ("payer_id", "payer_id"),
    ("plan_id", "plan_id"),
)

AMOUNTS = ("denied_amount", "recovery_amount", "adjustment_amount", "billed_amount")


def _c(name: str) -> Column:
    return F.col(name)


def reasons(lookups: DataFrame) -> DataFrame:
    """Reason dimension: ``reason_code_id``, ``reason_code``, ``reason_description``."""
    return code_set(lookups, "denial_reason").select(
        _c("code_id").alias("_reason_id"), _c("code").alias("reason_code"), _c("name").alias("reason_description")
    )


def conform_denials(
    denials: DataFrame, lookups: DataFrame, run_ts: dt.datetime, prefix: str = SOURCE_PREFIX
) -> DataFrame:
    """One fact row per source row, bound to the 34 fact columns by name."""
    r = reasons(lookups)
    x = denials.join(r, denials["reason_code_id"] == r["_reason_id"], "left")
    keys = {name: source_key(prefix, src).alias(name) for name, src in PREFIXED_KEYS}
    return x.select(
        _c("denial_id").cast("bigint"),
        keys["transaction_id"],
        keys["charge_id"],
        "charge_post_date",
        "charge_service_date",
        keys["procedure_id"],
        keys["patient_id"],
        keys["location_id"],
        keys["department_id"],
        keys["billing_provider_id"],
        keys["service_provider_id"],
        keys["payer_id"],
        keys["plan_id"],
        _c("procedure_id").cast("string").alias("procedure_code"),
        _c("diagnosis_id").cast("bigint"),
        "invoice_number",
        "reason_code",
        "reason_description",
        "category", "cause", "root_cause", "reason_group", "resolution_category", "status",
        "is_primary", "is_first", "post_date", "complete_date", "days_to_close",
        *[_c(a).cast(MONEY).alias(a) for a in AMOUNTS],
        ts_literal(run_ts).alias("updated_ts"),
    )


def write_off_trend(denials: DataFrame) -> DataFrame:
    """Denied and written-off dollars by payer and quarter of posting, and their share of the quarter's denied dollars."""
    rows = denials.select("denial_id", "payer_id", "post_date", "denied_amount", "resolution_category").distinct()
    dollars = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)
    lost = F.when(norm_eq("resolution_category", "Written Off"), F.col("denied_amount"))
    sums = rows.groupBy("payer_id", F.trunc("post_date", "quarter").alias("quarter_start")).agg(
        dollars("denied_amount").alias("denied"), dollars(lost).alias("written_off")
    )
    share = lambda whole: F.when(whole != 0, F.col("written_off").cast("double") / whole.cast("double"))
    quarter = F.sum("denied").over(Window.partitionBy("quarter_start"))  # one row per payer
    return sums.withColumns({"write_off_rate": share(F.col("denied")), "quarter_share": share(quarter)})


def distinct_denials(denials: DataFrame, *columns: str) -> DataFrame:
    """One row per denial over ``columns`` (copies of a denial are identical)."""
    cols = ["denial_id", *[c for c in columns if c != "denial_id"]]
    return denials.select(*cols).dropDuplicates(["denial_id"])


def by_payer_month(denials: DataFrame) -> DataFrame:
    d = distinct_denials(denials, "payer_id", "post_date", "denied_amount", "recovery_amount")
    return d.groupBy("payer_id", month_start("post_date").alias("post_month")).agg(
        F.count(F.lit(1)).alias("denials"),
        F.coalesce(F.sum("denied_amount"), F.lit(0)).cast(MONEY).alias("denied"),
        F.coalesce(F.sum("recovery_amount"), F.lit(0)).cast(MONEY).alias("recovered"),
    )


def reason_summary(denials: DataFrame, lookups: DataFrame) -> DataFrame:
    d = distinct_denials(denials, "reason_group", "reason_code_id", "denied_amount", "recovery_amount")
    r = reasons(lookups).select("_reason_id", "reason_code")
    x = d.join(r, d["reason_code_id"] == r["_reason_id"], "left")
    out = x.groupBy("reason_group", "reason_code").agg(
        F.count(F.lit(1)).alias("denials"),
        F.coalesce(F.sum("denied_amount"), F.lit(0)).cast(MONEY).alias("denied"),
        F.coalesce(F.sum("recovery_amount"), F.lit(0)).cast(MONEY).alias("recovered"),
    )
    rate = F.when(_c("denied") != 0, _c("recovered").cast("double") / _c("denied").cast("double"))
    return out.withColumn("recovery_rate", rate)


def top_reasons_per_payer(denials: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` reasons per payer by distinct denials; ties by lower reason id."""
    d = distinct_denials(denials, "payer_id", "reason_code_id").where(
        _c("payer_id").isNotNull() & _c("reason_code_id").isNotNull()
    )
    counts = d.groupBy("payer_id", "reason_code_id").agg(F.count(F.lit(1)).alias("denials"))
    rank = F.row_number().over(
        Window.partitionBy("payer_id").orderBy(F.desc("denials"), F.asc("reason_code_id"))
    )
    return (
        counts.withColumn("reason_rank", rank.cast("int"))
        .where(_c("reason_rank") <= top)
        .select("payer_id", "reason_rank", "reason_code_id", "denials")
    )


def _closed_values(denials: DataFrame) -> DataFrame:
    """One days-to-close value per closed denial (the smallest if copies disagree)."""
    return (
        denials.where(_c("days_to_close").isNotNull())
        .groupBy("reason_group", "denial_id")
        .agg(F.min("days_to_close").alias("days"))
    )


def days_to_close_stats(denials: DataFrame) -> DataFrame:
    """Exact count, mean, median, 90th percentile and maximum per reason group.

    Quantiles come from a per-group histogram of values: the cumulative
    count per distinct value locates the smallest value whose share reaches
    the quantile, with no group ever collected into one task.
    """
    values = _closed_values(denials)
    hist = values.groupBy("reason_group", "days").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("reason_group").orderBy("days")
    total = F.sum("n").over(Window.partitionBy("reason_group"))
    cum = hist.withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "total", total
    )
    return cum.groupBy("reason_group").agg(
        F.first("total").alias("closed_count"),
        (F.sum(_c("days") * _c("n")).cast("double") / F.first("total")).alias("mean_days"),
        _smallest_reaching(0.5).cast("int").alias("median_days"),
        _smallest_reaching(0.9).cast("int").alias("p90_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def _smallest_reaching(q: float) -> Column:
    """Smallest ``days`` whose cumulative share reaches ``q``, in exact integer arithmetic."""
    frac = Fraction(q).limit_denominator(1000)
    reached = _c("cum") * F.lit(frac.denominator) >= _c("total") * F.lit(frac.numerator)
    return F.min(F.when(reached, _c("days")))


def approx_days_to_close_quantiles(denials: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile by reason group from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded-size summary per group on each
    task and merges summaries, so its cost does not grow with group size;
    the rank error is at most ``1 / accuracy`` of the group's count.
    """
    values = _closed_values(denials)
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return values.groupBy("reason_group").agg(F.count(F.lit(1)).alias("closed_count"), q.alias("_q")).select(
        "reason_group",
        "closed_count",
        _c("_q")[0].cast("int").alias("p50"),
        _c("_q")[1].cast("int").alias("p90"),
    )


def denied_charges_match(denials: DataFrame, charges: DataFrame) -> DataFrame:
    """Per charge department: charges, charges with a denial and matched denials.

    Denials are first counted per charge id, so the join meets one row per
    charge on each side and cannot fan out however many denials one charge
    carries.
    """
    per_charge = (
        denials.where(_c("charge_txn_id").isNotNull())
        .select("charge_txn_id", "denial_id")
        .dropDuplicates(["denial_id"])
        .groupBy("charge_txn_id")
        .agg(F.count(F.lit(1)).alias("_denials"))
    )
    ch = charges.select("charge_id", "department_id").dropDuplicates(["charge_id"])
    x = ch.join(per_charge, ch["charge_id"] == per_charge["charge_txn_id"], "left")
    return (
        x.groupBy("department_id")
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.count("_denials").alias("denied_charges"),
            F.coalesce(F.sum("_denials"), F.lit(0)).alias("denials"),
        )
        .withColumn("denied_share", _c("denied_charges").cast("double") / _c("charges"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

REASONS_SQL = "(SELECT DISTINCT code_id, code, name FROM code_lookups WHERE code_set = 'denial_reason')"

DENIALS_FACT_SQL = f"""
SELECT d.denial_id,
       '5~' || coalesce(CAST(payment_txn_id AS VARCHAR), '') AS transaction_id,
       '5~' || coalesce(CAST(charge_txn_id AS VARCHAR), '') AS charge_id,
       charge_post_date, charge_service_date,
       '5~' || coalesce(CAST(procedure_id AS VARCHAR), '') AS procedure_id,
       '5~' || coalesce(CAST(patient_id AS VARCHAR), '') AS patient_id,
       '5~' || coalesce(CAST(location_id AS VARCHAR), '') AS location_id,
       '5~' || coalesce(CAST(department_id AS VARCHAR), '') AS department_id,
       '5~' || coalesce(CAST(billing_provider_id AS VARCHAR), '') AS billing_provider_id,
       '5~' || coalesce(CAST(service_provider_id AS VARCHAR), '') AS service_provider_id,
       '5~' || coalesce(CAST(payer_id AS VARCHAR), '') AS payer_id,
       '5~' || coalesce(CAST(plan_id AS VARCHAR), '') AS plan_id,
       CAST(procedure_id AS VARCHAR) AS procedure_code, diagnosis_id, invoice_number,
       r.code AS reason_code, r.name AS reason_description,
       category, cause, root_cause, reason_group, resolution_category, status, is_primary, is_first,
       post_date, complete_date, days_to_close, denied_amount, recovery_amount, adjustment_amount, billed_amount
FROM denial_lines d LEFT JOIN {REASONS_SQL} r ON d.reason_code_id = r.code_id
"""

DENIALS_BY_PAYER_MONTH_SQL = """
SELECT payer_id, CAST(date_trunc('month', post_date) AS DATE) AS post_month, count(DISTINCT denial_id) AS denials,
       CAST(coalesce(sum(denied_amount), 0) AS DECIMAL(18,2)) AS denied,
       CAST(coalesce(sum(recovery_amount), 0) AS DECIMAL(18,2)) AS recovered
FROM (SELECT DISTINCT * FROM denial_lines) GROUP BY ALL
"""

DENIAL_REASON_SUMMARY_SQL = f"""
SELECT reason_group, r.code AS reason_code, count(DISTINCT denial_id) AS denials,
       CAST(coalesce(sum(denied_amount), 0) AS DECIMAL(18,2)) AS denied,
       CAST(coalesce(sum(recovery_amount), 0) AS DECIMAL(18,2)) AS recovered,
       CASE WHEN coalesce(sum(denied_amount), 0) = 0 THEN NULL
            ELSE CAST(coalesce(sum(recovery_amount), 0) AS DOUBLE) / CAST(sum(denied_amount) AS DOUBLE) END
         AS recovery_rate
FROM (SELECT DISTINCT * FROM denial_lines) d LEFT JOIN {REASONS_SQL} r ON d.reason_code_id = r.code_id
GROUP BY ALL
"""

DENIAL_TOP_REASONS_PER_PAYER_SQL = """
SELECT payer_id, CAST(reason_rank AS INTEGER) AS reason_rank, reason_code_id, denials FROM (
  SELECT payer_id, reason_code_id, count(DISTINCT denial_id) AS denials,
         row_number() OVER (PARTITION BY payer_id ORDER BY count(DISTINCT denial_id) DESC, reason_code_id) AS reason_rank
  FROM (SELECT DISTINCT * FROM denial_lines)
  WHERE payer_id IS NOT NULL AND reason_code_id IS NOT NULL
  GROUP BY payer_id, reason_code_id)
WHERE reason_rank <= 5
"""

DENIAL_DAYS_TO_CLOSE_STATS_SQL = """
WITH v AS (SELECT reason_group, denial_id, min(days_to_close) AS days
           FROM (SELECT DISTINCT * FROM denial_lines) WHERE days_to_close IS NOT NULL GROUP BY ALL),
h AS (SELECT reason_group, days, count(*) AS n FROM v GROUP BY ALL),
c AS (SELECT *, sum(n) OVER (PARTITION BY reason_group ORDER BY days) AS cum,
             sum(n) OVER (PARTITION BY reason_group) AS total FROM h)
SELECT reason_group, CAST(max(total) AS BIGINT) AS closed_count,
       CAST(sum(days * n) AS DOUBLE) / max(total) AS mean_days,
       CAST(min(days) FILTER (WHERE cum * 2 >= total) AS INTEGER) AS median_days,
       CAST(min(days) FILTER (WHERE cum * 10 >= total * 9) AS INTEGER) AS p90_days,
       max(days) AS max_days
FROM c GROUP BY reason_group
"""

DENIED_CHARGES_MATCH_SQL = """
SELECT c.department_id, count(DISTINCT c.charge_id) AS charges,
       count(DISTINCT CASE WHEN d.denial_id IS NOT NULL THEN c.charge_id END) AS denied_charges,
       count(DISTINCT d.denial_id) AS denials,
       count(DISTINCT CASE WHEN d.denial_id IS NOT NULL THEN c.charge_id END) / count(DISTINCT c.charge_id) AS denied_share
FROM (SELECT DISTINCT charge_id, department_id FROM charge_lines) c
LEFT JOIN (SELECT DISTINCT charge_txn_id, denial_id FROM denial_lines) d ON d.charge_txn_id = c.charge_id
GROUP BY c.department_id
"""

DENIAL_WRITE_OFF_TREND_SQL = """
WITH d AS (SELECT DISTINCT * FROM denial_lines),
q AS (
  SELECT payer_id, CAST(date_trunc('quarter', post_date) AS DATE) AS quarter_start,
         coalesce(sum(denied_amount), 0) AS denied,
         coalesce(sum(denied_amount) FILTER (WHERE lower(rtrim(resolution_category)) = 'written off'), 0) AS written_off
  FROM d GROUP BY ALL)
SELECT payer_id, quarter_start, CAST(denied AS DECIMAL(18,2)) AS denied, CAST(written_off AS DECIMAL(18,2)) AS written_off,
       CAST(written_off AS DOUBLE) / nullif(CAST(denied AS DOUBLE), 0) AS write_off_rate,
       CAST(written_off AS DOUBLE) / nullif(CAST((SELECT sum(denied) FROM q o WHERE o.quarter_start IS NOT DISTINCT FROM q.quarter_start) AS DOUBLE), 0) AS quarter_share
FROM q
"""
