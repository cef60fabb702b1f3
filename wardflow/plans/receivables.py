"""Accounts-receivable aging and practice attribution.

The aging job keeps positive open balances of a trailing window of AR
snapshots, attributes each to a practice and sums them by month, source,
facility, department, provider, practice, payer, age bucket and snapshot into
rows of the shared 20-column metric table.

Practice attribution
--------------------
A row's practice is its department's practice when the department has one,
otherwise the practice of every effective-dated bridge row under the
provider's parent whose interval (both ends inclusive, a NULL end never
matches) holds the posting date.  Every *counting* bridge row repeats the AR
row, even when the department decides the practice, so overlapping bridge
rows multiply balances; :func:`practice_fanout_audit` finds them.  For shared
providers a bridge row counts only when its practice equals the department's,
or the department has none and the bridge row is the provider's own.  A
practice absent from the practice dimension becomes NULL.

Scale notes: the snapshot scan is pruned to the window by pushed-down filters;
departments, providers and the bridge are dimensions that the planner
broadcasts when their measured size allows, else sort-merge joins with
adaptive skew splitting; the sum is a partial aggregate before the shuffle, so
a payer holding a tenth of all rows costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import aging_bucket, day_key, day_text, lookback_start, month_start, norm_eq, to_day
from wardflow.functions.dates import DateLike, as_date, ts_literal
from wardflow.operators.relational import join_effective
from wardflow.sources.tables import code_set

#: Providers that practise under a shared parent; their bridge rows need the shared rule.
SHARED_PROVIDERS: tuple[str, ...] = ("1~20417", "5~131552", "1~20388", "5~130745")

AR_METRIC_ID = 11
MONEY = "decimal(18,2)"


def _c(name: str) -> Column:
    return F.col(name)


def counting_bridge_rows(
    ar: DataFrame,
    departments: DataFrame,
    providers: DataFrame,
    bridge: DataFrame,
    shared_providers: Sequence[str] = SHARED_PROVIDERS,
    bin_days: int | None = None,
) -> DataFrame:
    """AR rows left-joined to the bridge rows that count for them.

    ``bin_days`` speeds up parents with thousands of assignments, see
    :func:`~wardflow.operators.relational.join_effective`.

    Adds ``dept_practice_id``, ``parent_provider_id``, ``bridge_provider_id``
    and ``bridge_practice_id``; a row without a counting bridge row appears
    once with NULL bridge columns.
    """
    dept = departments.select(
        _c("department_id").alias("_dept_id"), _c("practice_id").alias("dept_practice_id")
    )
    prov = providers.select(
        _c("provider_id").alias("_prov_id"), _c("parent_provider_id").alias("parent_provider_id")
    )
    br = bridge.select(
        _c("parent_provider_id").alias("_br_parent"),
        _c("provider_id").alias("bridge_provider_id"),
        _c("practice_id").alias("bridge_practice_id"),
        _c("effective_date").alias("_br_start"),
        _c("end_date").alias("_br_end"),
    )
    x = (
        ar.join(dept, ar["department_id"] == dept["_dept_id"], "left")
        .join(prov, ar["provider_id"] == prov["_prov_id"], "left")
        .drop("_dept_id", "_prov_id")
    )
    shared = _c("provider_id").isin(list(shared_providers))
    shared_rule = (_c("bridge_practice_id") == _c("dept_practice_id")) | (
        _c("dept_practice_id").isNull() & (_c("bridge_provider_id") == _c("provider_id"))
    )
    joined = join_effective(
        x, br, _c("_br_parent") == _c("parent_provider_id"), _c("post_date"), _c("_br_start"), _c("_br_end"),
        residual=F.when(shared, shared_rule).otherwise(F.lit(True)), bin_days=bin_days,
    )
    return joined.drop("_br_parent", "_br_start", "_br_end")


def attribute_practice(
    ar: DataFrame,
    departments: DataFrame,
    providers: DataFrame,
    bridge: DataFrame,
    lookups: DataFrame,
    shared_providers: Sequence[str] = SHARED_PROVIDERS,
    bin_days: int | None = None,
) -> DataFrame:
    """AR rows with ``practice_id`` and ``bridge_provider_id`` (fan-out kept).

    Also keeps ``candidate_practice_id`` (the department's or the bridge
    row's practice before the dimension check) and ``parent_provider_id`` for
    diagnostics.
    """
    practices = code_set(lookups, "practice").select(_c("code_id").alias("_practice_id"))
    x = counting_bridge_rows(ar, departments, providers, bridge, shared_providers, bin_days)
    x = x.withColumn("candidate_practice_id", F.coalesce(_c("dept_practice_id"), _c("bridge_practice_id")))
    return x.join(practices, _c("candidate_practice_id") == _c("_practice_id"), "left").withColumnRenamed(
        "_practice_id", "practice_id"
    )


def in_window(ar: DataFrame, as_of: DateLike, lookback_months: int = 1) -> DataFrame:
    """Positive balances of snapshots from the window start through ``as_of``."""
    start = lookback_start(as_of, lookback_months)
    return ar.where(
        _c("snapshot_date").between(F.lit(start), F.lit(as_date(as_of))) & (_c("amount") > 0)
    )


def month_fingerprints(ar: DataFrame) -> DataFrame:
    """Rows of every snapshot month and a sum over them that tells changed months, in whatever order rows come."""
    rows = F.xxhash64(*ar.columns, F.array(*[_c(c).isNull() for c in ar.columns])).cast("decimal(20,0)")
    return ar.groupBy(month_start("snapshot_date").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("source_rows"), F.sum(rows).cast("decimal(38,0)").alias("fingerprint")
    )


def of_months(ar: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Snapshots of some months, by plain date ranges that reach the scan."""
    ranges = [_c("snapshot_date").between(F.lit(m), F.last_day(F.lit(m))) for m in months]
    return ar.where(reduce(Column.__or__, ranges, F.lit(False)))


def days_outstanding(ar: DataFrame, charges: DataFrame, departments: DataFrame, days: int = 90) -> DataFrame:
    """Month-end positive receivables per facility over its average daily charges of the ``days`` before."""
    sites = departments.select(F.col("department_id").alias("_dept"), "site_code").dropDuplicates(["_dept"])
    ends = ar.groupBy(F.trunc("snapshot_date", "month")).agg(F.max("snapshot_date").alias("month_end")).select("month_end")
    ends = F.broadcast(ends.where("month_end is not null"))  # one row per month
    owed = ar.where("amount > 0").join(ends, F.col("snapshot_date") == F.col("month_end"), "left_semi")
    owed = owed.groupBy("snapshot_date", "department_id").agg(F.sum("amount").alias("receivable"))
    made = charges.where(norm_eq("txn_type", "Charge") & norm_eq("status", "Active"))
    made = made.groupBy(to_day("posted_ts").alias("posted"), "department_id").agg(F.sum("charge_amount").alias("charged"))
    made = made.join(ends, F.col("posted").between(F.date_sub("month_end", days - 1), F.col("month_end")))
    both = owed.select("snapshot_date", "department_id", "receivable", F.lit(None).cast("decimal(18,2)").alias("charged")).unionByName(
        made.select(F.col("month_end").alias("snapshot_date"), "department_id", F.lit(None).cast("decimal(18,2)").alias("receivable"), "charged")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)")
    sums = both.join(sites, F.col("department_id") == F.col("_dept"), "left").groupBy("snapshot_date", "site_code").agg(
        total("receivable").alias("receivable"), total("charged").alias(f"charges_{days}_days")
    )
    charged = F.col(f"charges_{days}_days").cast("double")
    return sums.withColumn("days_outstanding", F.when(charged > 0, F.col("receivable").cast("double") / (charged / days)))


def to_metric_rows(
    df: DataFrame, metric_id: int, value: str, run_ts: dt.datetime, groups: Sequence[Column | None]
) -> DataFrame:
    """Shapes an aggregate as rows of the 20-column metric table."""
    null_text = F.lit(None).cast("string")
    report_groups = list(groups) + [None] * (7 - len(groups))
    return df.select(
        F.lit(metric_id).cast("int").alias("metric_id"),
        _c("metric_date").cast("date"),
        _c("source_id").cast("int"),
        _c("location_id").cast("bigint"),
        _c("department_id").cast("bigint"),
        _c("provider_id").cast("string"),
        _c("practice_id").cast("bigint"),
        _c("payer_id").cast("string"),
        null_text.alias("service_line"),
        *[(g if g is not None else null_text).cast("string").alias(f"report_group_{i + 1}")
          for i, g in enumerate(report_groups)],
        F.lit(None).cast(MONEY).alias("numerator"),
        F.lit(None).cast(MONEY).alias("denominator"),
        _c(value).cast(MONEY).alias("metric_value"),
        ts_literal(run_ts).alias("updated_ts"),
    )


def ar_aging_metrics(
    ar: DataFrame,
    departments: DataFrame,
    providers: DataFrame,
    bridge: DataFrame,
    lookups: DataFrame,
    as_of: DateLike,
    run_ts: dt.datetime,
    lookback_months: int = 1,
    metric_id: int = AR_METRIC_ID,
    shared_providers: Sequence[str] = SHARED_PROVIDERS,
) -> DataFrame:
    """Metric rows of positive AR in the window, by month and eight dimensions."""
    window = in_window(ar, as_of, lookback_months)
    return balance_metrics(window, departments, providers, bridge, lookups, run_ts, metric_id, shared_providers)


def balance_metrics(
    ar: DataFrame, departments: DataFrame, providers: DataFrame, bridge: DataFrame, lookups: DataFrame,
    run_ts: dt.datetime, metric_id: int = AR_METRIC_ID, shared_providers: Sequence[str] = SHARED_PROVIDERS,
) -> DataFrame:
    """Metric rows of the given balances."""
    window = ar.select(
        "snapshot_date", "source_id", "location_id", "department_id", "provider_id", "payer_id",
        "post_date", "age_days", "amount",
    )
    attributed = attribute_practice(window, departments, providers, bridge, lookups, shared_providers)
    sums = attributed.groupBy(
        month_start("snapshot_date").alias("metric_date"),
        "source_id", "location_id", "department_id", "provider_id", "practice_id", "payer_id",
        aging_bucket("age_days").alias("aging_bucket"),
        "snapshot_date",
    ).agg(F.sum("amount").alias("metric_value"))
    return to_metric_rows(
        sums, metric_id, "metric_value", run_ts,
        [_c("aging_bucket"), F.lit("Snapshot"), day_text("snapshot_date")],
    )


def ar_practice_attribution(
    ar: DataFrame, departments: DataFrame, providers: DataFrame, bridge: DataFrame, lookups: DataFrame,
    shared_providers: Sequence[str] = SHARED_PROVIDERS, bin_days: int | None = None,
) -> DataFrame:
    """Every AR row with its practice, one row per counting bridge row."""
    rows = ar.select("snapshot_date", "txn_id", "provider_id", "department_id", "post_date", "amount")
    return attribute_practice(rows, departments, providers, bridge, lookups, shared_providers, bin_days).select(
        "snapshot_date", "txn_id", "provider_id", "department_id", "post_date", "amount",
        "practice_id", "bridge_provider_id",
    )


def unattributed_balances(
    ar: DataFrame, departments: DataFrame, providers: DataFrame, bridge: DataFrame, lookups: DataFrame,
    as_of: DateLike, lookback_months: int = 1, shared_providers: Sequence[str] = SHARED_PROVIDERS,
) -> DataFrame:
    """Window balances that end with no practice, by reason."""
    window = in_window(ar, as_of, lookback_months).select(
        "provider_id", "department_id", "post_date", "amount"
    )
    x = attribute_practice(window, departments, providers, bridge, lookups, shared_providers)
    reason = (
        F.when(_c("candidate_practice_id").isNotNull(), F.lit("practice_missing"))
        .when(_c("parent_provider_id").isNull(), F.lit("no_link"))
        .otherwise(F.lit("no_bridge_match"))
    )
    return (
        x.where(_c("practice_id").isNull())
        .groupBy(reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("amount").cast(MONEY).alias("balance"))
    )


def practice_fanout_audit(
    ar: DataFrame, departments: DataFrame, providers: DataFrame, bridge: DataFrame,
    as_of: DateLike, lookback_months: int = 1, shared_providers: Sequence[str] = SHARED_PROVIDERS,
) -> DataFrame:
    """Keys whose window rows match two or more counting bridge rows.

    The window rows are first summed per (provider, department, posting
    date), because the counting bridge rows depend on nothing else; the
    bridge join then runs on distinct keys only.
    """
    keys = ["provider_id", "department_id", "post_date"]
    per_key = (
        in_window(ar, as_of, lookback_months)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("ar_rows"), F.sum("amount").alias("_amount"))
    )
    matched = counting_bridge_rows(per_key, departments, providers, bridge, shared_providers)
    return (
        matched.groupBy(*keys)
        .agg(
            F.count("bridge_provider_id").alias("bridge_rows"),
            F.array_sort(F.collect_set("bridge_practice_id")).alias("practices"),
            F.first("ar_rows").alias("ar_rows"),
            F.first("_amount").alias("_amount"),
        )
        .where(_c("bridge_rows") >= 2)
        .select(
            *keys, "bridge_rows", "practices", "ar_rows",
            (_c("_amount") * (_c("bridge_rows") - 1)).cast(MONEY).alias("extra_amount"),
        )
    )


def age_buckets(ar: DataFrame) -> DataFrame:
    """Balance and row count by snapshot date and bucket over all history."""
    return ar.groupBy("snapshot_date", aging_bucket("age_days").alias("aging_bucket")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").cast(MONEY).alias("balance"),
        F.coalesce(F.sum(F.when(_c("amount") > 0, _c("amount"))), F.lit(0)).cast(MONEY).alias("positive_balance"),
    )


def aging_trend_monthly(ar: DataFrame) -> DataFrame:
    """Positive balance and open transactions by bucket on each month's last snapshot."""
    last = ar.groupBy(month_start("snapshot_date").alias("_m")).agg(F.max("snapshot_date").alias("snapshot_date"))
    rows = ar.where(_c("amount") > 0).join(last.select("snapshot_date"), "snapshot_date", "left_semi")
    return (
        rows.groupBy("snapshot_date", aging_bucket("age_days").alias("aging_bucket"))
        .agg(F.sum("amount").cast(MONEY).alias("balance"), F.count_distinct("txn_id").alias("txns"))
        .withColumn("avg_balance", _c("balance").cast("double") / _c("txns"))
    )


def balance_by_payer_bucket(ar: DataFrame, snapshot: DateLike) -> DataFrame:
    """Positive AR of one snapshot by payer and bucket with each bucket's share."""
    rows = ar.where((_c("snapshot_date") == F.lit(as_date(snapshot))) & (_c("amount") > 0))
    per = rows.groupBy("payer_id", aging_bucket("age_days").alias("aging_bucket")).agg(
        F.sum("amount").cast(MONEY).alias("balance"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("txn_id").alias("txns"),
    )
    payer_total = F.sum("balance").over(Window.partitionBy("payer_id"))
    return per.withColumn("share", _c("balance").cast("double") / payer_total.cast("double"))


def credit_balances(ar: DataFrame, providers: DataFrame, snapshot: DateLike) -> DataFrame:
    """Negative balances of one snapshot by provider, with the provider's name."""
    rows = ar.where((_c("snapshot_date") == F.lit(as_date(snapshot))) & (_c("amount") < 0))
    per = rows.groupBy("provider_id").agg(
        F.sum("amount").cast(MONEY).alias("credit_total"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("txn_id").alias("txns"),
    )
    names = providers.select(_c("provider_id").alias("_pid"), "provider_name")
    return per.join(names, per["provider_id"] == names["_pid"], "left").select(
        "provider_id", "provider_name", "credit_total", "row_count", "txns"
    )


def snapshot_day_keys(ar: DataFrame) -> DataFrame:
    """Day key text and month start of each snapshot date."""
    return ar.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("row_count")).select(
        "snapshot_date",
        day_key("snapshot_date").alias("day_key"),
        month_start("snapshot_date").alias("month_start"),
        "row_count",
    )


def top_payers_by_rows(ar: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Payers holding at least ``min_share`` of all snapshot rows.

    One scan with a map-side partial count per payer; the per-payer counts
    are exact, which meets any error bound on them.  The grand total is
    summed over the small per-payer result.
    """
    per = ar.groupBy("payer_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = F.sum("est_rows").over(Window.partitionBy(F.lit(0)))
    return (
        per.withColumn("_n", total)
        .where(_c("payer_id").isNotNull() & (_c("est_rows") >= F.lit(min_share) * _c("_n")))
        .select("payer_id", "est_rows")
    )


def month_ends(ar: DataFrame) -> DataFrame:
    """Last ``snapshot_date`` of every calendar month, with the ones around it and how many come ``later``; one row per month."""
    ends = ar.groupBy(month_start("snapshot_date")).agg(F.max("snapshot_date").alias("d")).where("d is not null")
    listed = ends.agg(F.array_sort(F.collect_list("d")).alias("all"))
    return listed.select("all", F.posexplode("all").alias("i", "snapshot_date")).select(
        "snapshot_date", F.when(_c("i") > 0, F.get("all", _c("i") - 1)).alias("prior_end"), F.get("all", _c("i") + 1).alias("next_end"),
        (F.size("all") - 1 - _c("i")).alias("later"),
    )


def open_at(ar: DataFrame, ends: DataFrame) -> DataFrame:
    """Open transactions at the ``snapshot_date`` of ``ends``, one row per month, by their latest row there."""
    latest = ar.select("snapshot_date", "txn_id", "loaded_ts", "amount", "age_days").join(F.broadcast(ends), "snapshot_date")
    return latest.groupBy(*ends.columns, "txn_id").agg(
        F.max(F.struct("loaded_ts", "amount", "age_days")).alias("x")
    ).where("x.amount > 0")


def aging_rollforward(ar: DataFrame) -> DataFrame:
    """Balances that opened, cleared or moved between buckets from one month end to the next.

    A transaction's latest row of a month end counts.  It is the closing side of
    that month end and the opening side of the next, so both sides meet in one
    grouping instead of a self-join.
    """
    latest = open_at(ar, month_ends(ar))
    bucket, nothing = F.coalesce(aging_bucket(_c("x.age_days")), F.lit("unknown")), F.lit(0).cast(MONEY)
    side = lambda at, opening, closing: F.struct(
        at.alias("at"), F.when(F.lit(opening), bucket).alias("was"), F.when(F.lit(closing), bucket).alias("is"),
        (_c("x.amount") if opening else nothing).alias("opening"), (_c("x.amount") if closing else nothing).alias("closing"),
    )
    here = F.when(_c("prior_end").isNotNull(), _c("snapshot_date"))  # the first month end has nothing to compare with
    sides = latest.select("txn_id", F.inline(F.array(side(here, False, True), side(_c("next_end"), True, False))))
    moved = sides.where("at is not null").groupBy("at", "txn_id").agg(
        F.coalesce(F.max("was"), F.lit("none")).alias("from_bucket"), F.coalesce(F.max("is"), F.lit("none")).alias("to_bucket"),
        F.sum("opening").alias("opening"), F.sum("closing").alias("closing"),
    )
    return moved.groupBy(_c("at").alias("snapshot_date"), "from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("opening").cast(MONEY).alias("opening"), F.sum("closing").cast(MONEY).alias("closing")
    )


def practice_scorecard(
    ar: DataFrame, departments: DataFrame, providers: DataFrame, bridge: DataFrame, lookups: DataFrame,
    charges: DataFrame, denials: DataFrame, shared_providers: Sequence[str] = SHARED_PROVIDERS,
) -> DataFrame:
    """Month-end receivables, charges and denials of every practice, by month.

    Receivables follow the attribution of the aging job; charges and denials
    belong to their department's practice.  Facts are summed per department
    before they meet the dimensions.
    """
    owed = ar.where("amount > 0").join(F.broadcast(month_ends(ar).select("snapshot_date")), "snapshot_date", "left_semi")
    owed = owed.groupBy(month_start("snapshot_date").alias("month"), "provider_id", "department_id", "post_date").agg(
        F.sum("amount").alias("receivable"), F.sum(F.when(_c("age_days") > 90, _c("amount"))).alias("over_90")
    )
    owed = attribute_practice(owed, departments, providers, bridge, lookups, shared_providers)

    known = code_set(lookups, "practice").select(_c("code_id").alias("practice_id"))
    owner = departments.select(_c("department_id").alias("_dept"), "practice_id").join(known, "practice_id", "left_semi")
    made = charges.where(norm_eq("txn_type", "Charge") & norm_eq("status", "Active"))
    made = made.groupBy(month_start("service_ts").alias("month"), "department_id").agg(F.sum("charge_amount").alias("charges"))
    lost = denials.select("denial_id", "department_id", "post_date", "denied_amount", "recovery_amount").distinct()
    lost = lost.groupBy(month_start("post_date").alias("month"), "department_id").agg(
        F.sum("denied_amount").alias("denied"), F.sum("recovery_amount").alias("recovered")
    )
    activity = made.unionByName(lost, allowMissingColumns=True).join(owner, _c("department_id") == _c("_dept"), "left")
    every = owed.select("month", "practice_id", "receivable", "over_90").unionByName(
        activity.select("month", "practice_id", "charges", "denied", "recovered"), allowMissingColumns=True
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c)
    sums = every.groupBy("month", "practice_id").agg(*[total(c) for c in ("receivable", "over_90", "charges", "denied", "recovered")])
    share = F.when(_c("receivable") != 0, _c("over_90").cast("double") / _c("receivable").cast("double"))
    return sums.select("month", "practice_id", "receivable", "over_90", share.alias("over_90_share"), "charges", "denied", "recovered")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the source tables, as plain statements of
# what each result holds.  Parameters are the jobs' defaults: as_of 2024-06-15,
# lookback 1 (window from 2024-04-01), snapshot 2024-06-30.

AGING_BUCKET_SQL = """CASE WHEN age_days BETWEEN 0 AND 30 THEN '0-30'
     WHEN age_days BETWEEN 31 AND 60 THEN '31-60'
     WHEN age_days BETWEEN 61 AND 90 THEN '61-90'
     WHEN age_days BETWEEN 91 AND 120 THEN '91-120'
     WHEN age_days > 120 THEN '121+' END"""

ATTRIBUTION_SQL = """
SELECT a.*, d.practice_id AS dept_practice_id, p.parent_provider_id AS parent_id,
       b.provider_id AS bridge_provider_id, b.practice_id AS bridge_practice_id,
       coalesce(d.practice_id, b.practice_id) AS candidate_practice_id,
       pr.code_id AS practice_id
FROM {source} a
LEFT JOIN departments d ON a.department_id = d.department_id
LEFT JOIN providers p ON a.provider_id = p.provider_id
LEFT JOIN provider_practices b
  ON b.parent_provider_id = p.parent_provider_id
 AND b.effective_date <= a.post_date AND a.post_date <= b.end_date
 AND (CASE WHEN a.provider_id IN ('1~20417', '5~131552', '1~20388', '5~130745')
           THEN b.practice_id = d.practice_id
                OR (d.practice_id IS NULL AND b.provider_id = a.provider_id)
           ELSE TRUE END)
LEFT JOIN (SELECT DISTINCT code_id FROM code_lookups WHERE code_set = 'practice') pr
  ON pr.code_id = coalesce(d.practice_id, b.practice_id)
"""

AR_WINDOW_SQL = """(SELECT snapshot_date, txn_id, source_id, post_date, age_days, location_id, department_id,
        provider_id, payer_id, amount
 FROM ar_snapshots
 WHERE snapshot_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-15' AND amount > 0)"""

AR_AGING_METRICS_SQL = f"""
WITH x AS ({ATTRIBUTION_SQL.format(source=AR_WINDOW_SQL)})
SELECT 11 AS metric_id, CAST(date_trunc('month', snapshot_date) AS DATE) AS metric_date,
       source_id, location_id, department_id, provider_id, practice_id, payer_id,
       CAST(NULL AS VARCHAR) AS service_line,
       {AGING_BUCKET_SQL} AS report_group_1,
       'Snapshot' AS report_group_2, strftime(snapshot_date, '%Y-%m-%d') AS report_group_3,
       CAST(NULL AS VARCHAR) AS report_group_4, CAST(NULL AS VARCHAR) AS report_group_5,
       CAST(NULL AS VARCHAR) AS report_group_6, CAST(NULL AS VARCHAR) AS report_group_7,
       CAST(NULL AS DECIMAL(18,2)) AS numerator, CAST(NULL AS DECIMAL(18,2)) AS denominator,
       CAST(sum(amount) AS DECIMAL(18,2)) AS metric_value
FROM x
GROUP BY ALL
"""

AR_PRACTICE_ATTRIBUTION_SQL = f"""
SELECT snapshot_date, txn_id, provider_id, department_id, post_date, amount, practice_id, bridge_provider_id
FROM ({ATTRIBUTION_SQL.format(source='ar_snapshots')})
"""

AR_UNATTRIBUTED_BALANCES_SQL = f"""
SELECT CASE WHEN candidate_practice_id IS NOT NULL THEN 'practice_missing'
            WHEN parent_id IS NULL THEN 'no_link' ELSE 'no_bridge_match' END AS reason,
       count(*) AS row_count, CAST(sum(amount) AS DECIMAL(18,2)) AS balance
FROM ({ATTRIBUTION_SQL.format(source=AR_WINDOW_SQL)})
WHERE practice_id IS NULL
GROUP BY 1
"""

AR_PRACTICE_FANOUT_AUDIT_SQL = f"""
WITH w AS {AR_WINDOW_SQL},
k AS (
  SELECT k.provider_id, k.department_id, k.post_date, count(b.provider_id) AS bridge_rows,
         list_sort(list(DISTINCT b.practice_id) FILTER (WHERE b.practice_id IS NOT NULL)) AS practices
  FROM (SELECT DISTINCT provider_id, department_id, post_date FROM w) k
  LEFT JOIN departments d ON k.department_id = d.department_id
  LEFT JOIN providers p ON k.provider_id = p.provider_id
  LEFT JOIN provider_practices b
    ON b.parent_provider_id = p.parent_provider_id
   AND b.effective_date <= k.post_date AND k.post_date <= b.end_date
   AND (CASE WHEN k.provider_id IN ('1~20417', '5~131552', '1~20388', '5~130745')
             THEN b.practice_id = d.practice_id
                  OR (d.practice_id IS NULL AND b.provider_id = k.provider_id)
             ELSE TRUE END)
  GROUP BY k.provider_id, k.department_id, k.post_date
)
SELECT k.provider_id, k.department_id, k.post_date, k.bridge_rows, k.practices,
       count(*) AS ar_rows, CAST(sum(w.amount) * (k.bridge_rows - 1) AS DECIMAL(18,2)) AS extra_amount
FROM k JOIN w
  ON w.provider_id IS NOT DISTINCT FROM k.provider_id
 AND w.department_id IS NOT DISTINCT FROM k.department_id
 AND w.post_date = k.post_date
WHERE k.bridge_rows >= 2
GROUP BY k.provider_id, k.department_id, k.post_date, k.bridge_rows, k.practices
"""

AR_AGE_BUCKETS_SQL = f"""
SELECT snapshot_date, {AGING_BUCKET_SQL} AS aging_bucket, count(*) AS row_count,
       CAST(sum(amount) AS DECIMAL(18,2)) AS balance,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(18,2)) AS positive_balance
FROM ar_snapshots GROUP BY ALL
"""

AR_AGING_TREND_MONTHLY_SQL = f"""
SELECT snapshot_date, {AGING_BUCKET_SQL} AS aging_bucket,
       CAST(sum(amount) AS DECIMAL(18,2)) AS balance, count(DISTINCT txn_id) AS txns,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT txn_id) AS avg_balance
FROM ar_snapshots
WHERE amount > 0
  AND snapshot_date IN (SELECT max(snapshot_date) FROM ar_snapshots GROUP BY date_trunc('month', snapshot_date))
GROUP BY ALL
"""

AR_BALANCE_BY_PAYER_BUCKET_SQL = f"""
SELECT payer_id, aging_bucket, balance, row_count, txns,
       CAST(balance AS DOUBLE) / CAST(sum(balance) OVER (PARTITION BY payer_id) AS DOUBLE) AS share
FROM (SELECT payer_id, {AGING_BUCKET_SQL} AS aging_bucket, CAST(sum(amount) AS DECIMAL(18,2)) AS balance,
             count(*) AS row_count, count(DISTINCT txn_id) AS txns
      FROM ar_snapshots WHERE snapshot_date = DATE '2024-06-30' AND amount > 0 GROUP BY ALL)
"""

AR_CREDIT_BALANCES_SQL = """
SELECT a.provider_id, p.provider_name, a.credit_total, a.row_count, a.txns
FROM (SELECT provider_id, CAST(sum(amount) AS DECIMAL(18,2)) AS credit_total, count(*) AS row_count,
             count(DISTINCT txn_id) AS txns
      FROM ar_snapshots WHERE snapshot_date = DATE '2024-06-30' AND amount < 0 GROUP BY provider_id) a
LEFT JOIN providers p ON a.provider_id = p.provider_id
"""

AR_SNAPSHOT_DAY_KEYS_SQL = """
SELECT snapshot_date, strftime(snapshot_date, '%Y-%d-%m') AS day_key,
       CAST(date_trunc('month', snapshot_date) AS DATE) AS month_start, count(*) AS row_count
FROM ar_snapshots GROUP BY snapshot_date
"""

AR_DAYS_OUTSTANDING_SQL = """
WITH ends AS (SELECT max(snapshot_date) AS d FROM ar_snapshots WHERE snapshot_date IS NOT NULL GROUP BY date_trunc('month', snapshot_date)),
owed AS (
  SELECT snapshot_date AS d, site_code, sum(amount) AS receivable
  FROM ar_snapshots LEFT JOIN departments USING (department_id)
  WHERE amount > 0 AND snapshot_date IN (SELECT d FROM ends) GROUP BY ALL),
made AS (
  SELECT d, site_code, sum(charge_amount) AS charged
  FROM charge_lines LEFT JOIN departments USING (department_id) JOIN ends ON CAST(posted_ts AS DATE) BETWEEN d - 89 AND d
  WHERE lower(rtrim(txn_type)) = 'charge' AND lower(rtrim(status)) = 'active' GROUP BY ALL)
SELECT coalesce(o.d, m.d) AS snapshot_date, coalesce(o.site_code, m.site_code) AS site_code,
       CAST(coalesce(receivable, 0) AS DECIMAL(18,2)) AS receivable, CAST(coalesce(charged, 0) AS DECIMAL(18,2)) AS charges_90_days,
       CASE WHEN charged > 0 THEN CAST(coalesce(receivable, 0) AS DOUBLE) / (CAST(charged AS DOUBLE) / 90) END AS days_outstanding
FROM owed o FULL JOIN made m ON o.d = m.d AND o.site_code IS NOT DISTINCT FROM m.site_code
"""

AR_AGING_ROLLFORWARD_SQL = f"""
WITH ends AS (SELECT max(snapshot_date) AS d FROM ar_snapshots GROUP BY date_trunc('month', snapshot_date)),
steps AS (SELECT d, lag(d) OVER (ORDER BY d) AS before FROM ends),
open AS (
  SELECT snapshot_date AS d, txn_id, amount, coalesce({AGING_BUCKET_SQL}, 'unknown') AS bucket
  FROM ar_snapshots WHERE snapshot_date IN (SELECT d FROM ends)
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, txn_id
    ORDER BY loaded_ts DESC, amount DESC NULLS LAST, age_days DESC NULLS LAST) = 1),
now AS (SELECT s.d AS at, o.* FROM steps s JOIN open o ON o.d = s.d WHERE s.before IS NOT NULL AND o.amount > 0),
old AS (SELECT s.d AS at, o.* FROM steps s JOIN open o ON o.d = s.before WHERE o.amount > 0)
SELECT coalesce(now.at, old.at) AS snapshot_date, coalesce(old.bucket, 'none') AS from_bucket,
       coalesce(now.bucket, 'none') AS to_bucket, count(*) AS txns,
       CAST(coalesce(sum(old.amount), 0) AS DECIMAL(18,2)) AS opening, CAST(coalesce(sum(now.amount), 0) AS DECIMAL(18,2)) AS closing
FROM now FULL JOIN old ON now.at = old.at AND now.txn_id = old.txn_id GROUP BY 1, 2, 3
"""

PRACTICE_SCORECARD_MONTHLY_SQL = f"""
WITH owner AS (
  SELECT department_id, practice_id FROM departments
  WHERE practice_id IN (SELECT code_id FROM code_lookups WHERE code_set = 'practice')),
owed AS (
  SELECT date_trunc('month', snapshot_date) AS month, practice_id, amount, age_days
  FROM ({ATTRIBUTION_SQL.format(source='ar_snapshots')})
  WHERE amount > 0 AND snapshot_date IN (SELECT max(snapshot_date) FROM ar_snapshots GROUP BY date_trunc('month', snapshot_date))),
every AS (
  SELECT month, practice_id, amount AS receivable, CASE WHEN age_days > 90 THEN amount END AS over_90,
         NULL AS charges, NULL AS denied, NULL AS recovered FROM owed
  UNION ALL
  SELECT date_trunc('month', service_ts), practice_id, NULL, NULL, charge_amount, NULL, NULL
  FROM charge_lines LEFT JOIN owner USING (department_id)
  WHERE lower(rtrim(txn_type)) = 'charge' AND lower(rtrim(status)) = 'active'
  UNION ALL
  SELECT date_trunc('month', post_date), practice_id, NULL, NULL, NULL, denied_amount, recovery_amount
  FROM (SELECT DISTINCT * FROM denial_lines) LEFT JOIN owner USING (department_id))
SELECT CAST(month AS DATE) AS month, practice_id, CAST(coalesce(sum(receivable), 0) AS DECIMAL(18,2)) AS receivable,
       CAST(coalesce(sum(over_90), 0) AS DECIMAL(18,2)) AS over_90,
       CAST(coalesce(sum(over_90), 0) AS DOUBLE) / CAST(sum(receivable) AS DOUBLE) AS over_90_share,
       CAST(coalesce(sum(charges), 0) AS DECIMAL(18,2)) AS charges, CAST(coalesce(sum(denied), 0) AS DECIMAL(18,2)) AS denied,
       CAST(coalesce(sum(recovered), 0) AS DECIMAL(18,2)) AS recovered
FROM every GROUP BY 1, 2
"""
