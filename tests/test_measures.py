import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wardflow.jobs import measures as jobs
from wardflow.plans import measures as plan

CASES = [
    (jobs.cumulative_units_monthly, plan.CUMULATIVE_UNITS_MONTHLY_SQL),
    (jobs.cumulative_units_by_grain, plan.CUMULATIVE_UNITS_BY_GRAIN_SQL),
    (jobs.cumulative_charge_units, plan.CUMULATIVE_CHARGE_UNITS_SQL),
    (jobs.cumulative_denied_amount, plan.CUMULATIVE_DENIED_AMOUNT_SQL),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, data, job, sql):
    tables = request.getfixturevalue(data)
    assert assert_same(job(spark, tables), duck(tables), sql) > 0


def _sales(spark):
    rows = [("Y", dt.date(2024, 1, 20), 3), ("X", dt.date(2024, 2, 10), 5), ("X", dt.date(2024, 4, 5), 7)]
    return spark.createDataFrame(rows, "slice string, sale_date date, units bigint")


def test_gaps_horizon_and_slices(spark):
    sales = _sales(spark)
    out = plan.cumulative(sales, sales, "units", ["slice"], "2024-01-01", "2024-06-30", "month")
    got = {(r["slice"], r["period_start"].month): r["value_cumulative"] for r in out.collect()}
    assert [got[("X", m)] for m in range(1, 7)] == [None, 5, 5, 12, None, None]
    assert [got[("Y", m)] for m in range(1, 7)] == [3, 3, 3, 3, None, None]


def test_unsliced_total_equals_plain_sum(spark):
    sales = _sales(spark)
    total = plan.cumulative(sales, sales, "units", [], "2024-01-01", "2024-06-30", "total").collect()
    assert [r["value_cumulative"] for r in total] == [15]
    monthly = plan.cumulative(sales, sales, "units", [], "2024-01-01", "2024-06-30", "month")
    assert [r[0] for r in monthly.orderBy("period_start").select("value_cumulative").collect()] == [
        3, 8, 8, 15, None, None
    ]


def test_last_running_total_equals_sum_in_calendar(spark, sf001):
    df = jobs.cumulative_units_by_grain(spark, sf001)
    total = df.where(F.col("grain") == "total").first()["units_cumulative"]
    li = spark.read.parquet(f"{sf001}/lineitem.parquet")
    expected = li.where(F.col("l_shipdate").cast("date").between("1995-01-01", "2002-12-31")).agg(
        F.sum(F.col("l_quantity").cast("bigint"))
    ).first()[0]
    assert total == expected
