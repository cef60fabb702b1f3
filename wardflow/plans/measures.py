"""Calendar-aware running totals ("cumulative units") for reports.

For each slice and report period the value is the sum of the slice's sales
dated on or before the period's last day, carried across periods without
sales, NULL before the slice's first sale.  Periods that *start* after the
horizon -- the latest sale date of the whole fact, ignoring slices and the
calendar -- are blank (NULL), so a partial last period still shows.  Sales
dated outside the calendar add nothing.

Plan shape: sales are summed per (slice, period) first, so the window only
ever sees one row per slice and period; each slice row is exploded over the
calendar's period starts (no cross join), joined to its sums with null-safe
keys (a NULL slice is a slice), and a running ``sum`` per slice ordered by
period does the carry.  The horizon is a scalar subquery in the same plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import norm_eq
from wardflow.functions.dates import DateLike, as_date

#: Grain -> months per period (day and total are special).
GRAINS = {"day": 0, "month": 1, "quarter": 3, "year": 12, "total": None}
_TRUNC = {"month": "month", "quarter": "quarter", "year": "year"}


def _c(name: str) -> Column:
    return F.col(name)


def period_start(date: Column, grain: str, first_day: dt.date) -> Column:
    """Start of the calendar period holding ``date`` (clipped to the calendar start)."""
    if grain == "day":
        return date
    if grain == "total":
        return F.lit(first_day)
    return F.greatest(F.trunc(date, _TRUNC[grain]), F.lit(first_day))


def period_starts(grain: str, first_day: dt.date, last_day: dt.date) -> Column:
    """Array of the calendar's period starts for ``grain``."""
    if grain == "total":
        return F.array(F.lit(first_day))
    if grain == "day":
        return F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))
    months = GRAINS[grain]
    aligned = F.trunc(F.lit(first_day), _TRUNC[grain])
    seq = F.sequence(aligned, F.trunc(F.lit(last_day), _TRUNC[grain]), F.expr(f"INTERVAL {months} MONTH"))
    return F.transform(seq, lambda p: F.greatest(p, F.lit(first_day)))


def period_end(start: Column, grain: str, last_day: dt.date) -> Column:
    if grain == "day":
        return start
    if grain == "total":
        return F.lit(last_day)
    nxt = F.add_months(F.trunc(start, _TRUNC[grain]), GRAINS[grain])
    return F.least(F.date_sub(nxt, 1), F.lit(last_day))


def cumulative(
    sales: DataFrame,
    horizon_fact: DataFrame,
    value: str,
    by: Sequence[str],
    first_day: DateLike,
    last_day: DateLike,
    grain: str = "month",
    slices_from: str = "calendar",
    out: str = "value_cumulative",
) -> DataFrame:
    """Running totals of ``value`` per slice ``by`` and period of ``grain``.

    ``sales`` has a ``sale_date`` column, ``value`` and the slice columns.
    ``horizon_fact`` supplies the horizon: the maximum of its ``sale_date``.
    ``slices_from`` picks the slices reported: ``'calendar'`` for slices with
    a sale dated in the calendar, ``'all'`` for slices with any sale row.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    first, last = as_date(first_day), as_date(last_day)
    by = list(by)
    in_cal = sales.where(_c("sale_date").between(F.lit(first), F.lit(last)))
    sums = in_cal.groupBy(*by, period_start(_c("sale_date"), grain, first).alias("period_start")).agg(
        F.sum(value).alias("_sum")
    )
    slice_rows = (in_cal if slices_from == "calendar" else sales).select(*by).distinct() if by else None
    if slice_rows is None:
        slice_rows = sales.sparkSession.range(1).select()
    grid = slice_rows.withColumn("period_start", F.explode(period_starts(grain, first, last)))
    cond = grid["period_start"] == sums["period_start"]
    for b in by:
        cond = cond & grid[b].eqNullSafe(sums[b])
    joined = grid.join(sums, cond, "left").select(*[grid[b] for b in by], grid["period_start"], sums["_sum"])
    order = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    running = F.sum("_sum").over(order.orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0))
    horizon = horizon_fact.agg(F.max("sale_date")).scalar()
    return joined.select(
        *by,
        "period_start",
        period_end(_c("period_start"), grain, last).alias("period_end"),
        F.when(_c("period_start") <= horizon, running).alias(out),
    )


# ------------------------------------------------------------ the report facts
def lineitem_sales(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Units sold per line: ship day, quantity truncated to whole units, product type."""
    q = _c("l_quantity")
    units = F.when(q.isNull() | F.isnan(q) | (F.abs(q) == float("inf")), F.lit(None)).otherwise(q.cast("bigint"))
    li = lineitem.select(_c("l_shipdate").cast("date").alias("sale_date"), units.alias("units"), "l_partkey")
    p = part.select(_c("p_partkey"), "p_type")
    return li.join(p, li["l_partkey"] == p["p_partkey"], "left").select("sale_date", "units", "p_type")


def cumulative_units_monthly(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    sales = lineitem_sales(lineitem, part)
    horizon = lineitem.select(_c("l_shipdate").cast("date").alias("sale_date"))
    return cumulative(
        sales, horizon, "units", ["p_type"], dt.date(1995, 1, 1), dt.date(2002, 12, 31), "month",
        out="units_cumulative",
    ).withColumn("units_cumulative", _c("units_cumulative").cast("bigint"))


def cumulative_units_by_grain(
    lineitem: DataFrame, first_day: DateLike = dt.date(1995, 1, 1), last_day: DateLike = dt.date(2002, 12, 31)
) -> DataFrame:
    """Unsliced running units at every grain, rolled up from one sum per day.

    A period's running total is that of its last day.  From the first scan on there is
    one row per day, so the windows are small.
    """
    first, last = as_date(first_day), as_date(last_day)
    q = _c("l_quantity")
    units = F.when(q.isNull() | F.isnan(q) | (F.abs(q) == float("inf")), F.lit(None)).otherwise(q.cast("bigint"))
    sold = lineitem.groupBy(_c("l_shipdate").cast("date").alias("day")).agg(F.sum(units).alias("units"), F.max(_c("l_shipdate").cast("date")).alias("sold"))
    calendar = lineitem.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    days = sold.unionByName(calendar, allowMissingColumns=True).groupBy("day").agg(F.sum("units").alias("units"), F.max("sold").alias("sold"))
    every = Window.partitionBy(F.lit(0))
    days = days.withColumn("horizon", F.max("sold").over(every)).where(_c("day").between(F.lit(first), F.lit(last)))
    running = F.sum("units").over(every.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    periods = F.array(*[
        F.struct(F.lit(g).alias("grain"), start.alias("period_start"), period_end(start, g, last).alias("period_end"))
        for g in GRAINS for start in [period_start(_c("day"), g, first)]
    ])
    listed = days.withColumn("running", running).select("day", "running", "horizon", F.inline(periods))
    shown = F.when(_c("period_start") <= F.max("horizon"), F.max_by("running", "day"))
    return listed.groupBy("grain", "period_start", "period_end").agg(shown.cast("bigint").alias("units_cumulative"))


def cumulative_charge_units(charges: DataFrame) -> DataFrame:
    qualifying = charges.where(norm_eq("txn_type", "Charge") & norm_eq("status", "Active")).select(
        _c("service_ts").cast("date").alias("sale_date"), "units", "department_id"
    )
    horizon = charges.select(_c("service_ts").cast("date").alias("sale_date"))
    return cumulative(
        qualifying, horizon, "units", ["department_id"], dt.date(2022, 10, 1), dt.date(2024, 6, 30), "month",
        slices_from="all", out="units_cumulative",
    ).withColumn("units_cumulative", _c("units_cumulative").cast("bigint"))


def cumulative_denied_amount(denials: DataFrame) -> DataFrame:
    rows = denials.select("denial_id", "payer_id", "post_date", "denied_amount").dropDuplicates(["denial_id"])
    sales = rows.select(_c("post_date").alias("sale_date"), "denied_amount", "payer_id")
    return cumulative(
        sales, sales, "denied_amount", ["payer_id"], dt.date(2022, 11, 1), dt.date(2024, 6, 30), "month",
        slices_from="all", out="denied_cumulative",
    ).withColumn("denied_cumulative", _c("denied_cumulative").cast("decimal(18,2)"))


CHARGE_SUMS = "department_id bigint, service_month date, posted_month date, charges bigint, units bigint, last_day date"


def charge_sums(charges: DataFrame) -> DataFrame:
    """Units of active charges per department, month of service and month of posting, and the latest service day of any row."""
    active = norm_eq("txn_type", "Charge") & norm_eq("status", "Active")
    day = _c("service_ts").cast("date")
    return charges.groupBy("department_id", F.trunc(day, "month").alias("service_month"), F.trunc("posted_ts", "month").alias("posted_month")).agg(
        F.count(F.when(active, 1)).alias("charges"), F.sum(F.when(active, _c("units"))).cast("bigint").alias("units"), F.max(day).alias("last_day")
    )


def restated_units(sums: DataFrame, first_day: DateLike = dt.date(2022, 10, 1), last_day: DateLike = dt.date(2024, 6, 30)) -> DataFrame:
    """Running units per department and month, now and as they stood when the month closed, from :func:`charge_sums`.

    At a month's close its total lacked what was posted later, so units enter that
    total in their month of service or of posting, whichever is later.  The calendar
    must consist of whole months.
    """
    first, last = as_date(first_day), as_date(last_day)
    sold = sums.where("charges > 0").withColumn("units", F.when(_c("service_month").between(F.lit(first), F.lit(last)), _c("units")))
    horizon = sums.select(_c("last_day").alias("sale_date"))
    total = lambda date, out: cumulative(
        sold.select("department_id", "units", date.alias("sale_date")), horizon, "units", ["department_id"], first, last, "month", "all", out
    )
    now = total(_c("service_month"), "units_now")
    closed = total(F.greatest("service_month", "posted_month"), "at_close").select(
        _c("department_id").alias("_department"), _c("period_start").alias("_start"), "at_close"
    )
    both = now.join(closed, now["department_id"].eqNullSafe(closed["_department"]) & (now["period_start"] == closed["_start"]))
    at_close = F.when(_c("units_now").isNotNull(), F.coalesce("at_close", F.lit(0)))
    return both.select(
        "department_id", "period_start", "period_end", _c("units_now").cast("bigint"), at_close.cast("bigint").alias("units_at_close"),
        (_c("units_now") - at_close).cast("bigint").alias("late_units"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).


def _cumulative_sql(sales: str, horizon: str, by: str, first: str, last: str, grain: str, slices: str,
                    out: str, cast: str) -> str:
    if grain == "total":
        period = f"DATE '{first}'"
    elif grain == "day":
        period = "d"
    else:
        period = f"greatest(CAST(date_trunc('{grain}', d) AS DATE), DATE '{first}')"
    by_sel = f"s.{by}, " if by else ""
    by_match = f"x.{by} IS NOT DISTINCT FROM s.{by} AND " if by else ""
    slice_q = f"SELECT DISTINCT {by} FROM {slices}" if by else "SELECT 1 AS one"
    return f"""
WITH cal AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '{first}', DATE '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY)),
periods AS (SELECT {period} AS ps, max(d) AS pe FROM cal GROUP BY 1),
sales AS ({sales}),
slices AS ({slice_q})
SELECT {by_sel}ps AS period_start, pe AS period_end,
       CAST(CASE WHEN ps > ({horizon}) THEN NULL
            ELSE (SELECT sum(v) FROM sales x WHERE {by_match}x.d BETWEEN DATE '{first}' AND pe) END AS {cast}) AS {out}
FROM slices s CROSS JOIN periods
"""


_LINEITEM_SALES_SQL = (
    "SELECT p.p_type, CAST(l.l_shipdate AS DATE) AS d, CASE WHEN isnan(l.l_quantity) OR isinf(l.l_quantity) "
    "THEN NULL ELSE CAST(trunc(l.l_quantity) AS BIGINT) END AS v FROM lineitem l "
    "LEFT JOIN part p ON p.p_partkey = l.l_partkey"
)

CUMULATIVE_UNITS_MONTHLY_SQL = _cumulative_sql(
    _LINEITEM_SALES_SQL, "SELECT max(CAST(l_shipdate AS DATE)) FROM lineitem", "p_type", "1995-01-01",
    "2002-12-31", "month", "sales WHERE d BETWEEN DATE '1995-01-01' AND DATE '2002-12-31'", "units_cumulative",
    "BIGINT",
)

CUMULATIVE_UNITS_BY_GRAIN_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS grain, * FROM ("
    + _cumulative_sql(_LINEITEM_SALES_SQL, "SELECT max(CAST(l_shipdate AS DATE)) FROM lineitem", "",
                      "1995-01-01", "2002-12-31", g, "", "units_cumulative", "BIGINT")
    + ")"
    for g in GRAINS
)

CUMULATIVE_CHARGE_UNITS_SQL = _cumulative_sql(
    "SELECT department_id, CAST(service_ts AS DATE) AS d, units AS v FROM charge_lines "
    "WHERE lower(rtrim(txn_type)) = 'charge' AND lower(rtrim(status)) = 'active'",
    "SELECT max(CAST(service_ts AS DATE)) FROM charge_lines", "department_id", "2022-10-01", "2024-06-30",
    "month", "sales", "units_cumulative", "BIGINT",
)

CUMULATIVE_DENIED_AMOUNT_SQL = _cumulative_sql(
    "SELECT DISTINCT denial_id, payer_id, post_date AS d, denied_amount AS v FROM denial_lines",
    "SELECT max(post_date) FROM denial_lines", "payer_id", "2022-11-01", "2024-06-30", "month", "sales",
    "denied_cumulative", "DECIMAL(18,2)",
)

CHARGE_UNITS_RESTATED_SQL = f"""
WITH now AS ({CUMULATIVE_CHARGE_UNITS_SQL}),
posted AS (
  SELECT n.department_id, n.period_start, sum(c.units) AS units
  FROM now n JOIN charge_lines c ON c.department_id IS NOT DISTINCT FROM n.department_id
   AND CAST(service_ts AS DATE) BETWEEN DATE '2022-10-01' AND period_end AND CAST(posted_ts AS DATE) <= period_end
  WHERE lower(rtrim(txn_type)) = 'charge' AND lower(rtrim(status)) = 'active' GROUP BY 1, 2)
SELECT n.department_id, n.period_start, n.period_end, units_cumulative AS units_now,
       CASE WHEN units_cumulative IS NOT NULL THEN CAST(coalesce(units, 0) AS BIGINT) END AS units_at_close,
       CAST(units_cumulative - coalesce(units, 0) AS BIGINT) AS late_units
FROM now n LEFT JOIN posted p ON n.department_id IS NOT DISTINCT FROM p.department_id AND n.period_start = p.period_start
"""
