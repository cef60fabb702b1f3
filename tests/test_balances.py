"""Shares of balances, and how balances clear, against reference SQL and small cases worked by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wardflow.jobs import receivables as jobs
from wardflow.plans import balances
from wardflow.plans import receivables as plan

REPORTS = [
    (jobs.ar_practice_balance_split, balances.AR_PRACTICE_BALANCE_SPLIT_SQL),
    (jobs.ar_collection_outlook, balances.AR_COLLECTION_OUTLOOK_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", REPORTS, ids=[job.__name__ for job, _ in REPORTS])
def test_report_equals_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


def test_shares_add_up_to_the_receivables(spark, sf001):
    shares = {r[0]: r[1] for r in jobs.ar_practice_balance_split(spark, sf001).groupBy("snapshot_date").agg({"balance": "sum"}).collect()}
    owed = duck(sf001).sql("SELECT snapshot_date, sum(amount) FROM ar_snapshots WHERE amount > 0 GROUP BY 1").fetchall()
    assert shares == dict(owed)


def test_chances_of_a_chain_solved_by_hand():
    found = balances.clearing_chances({("a", "none"): 1, ("a", "a"): 1, ("b", "a"): 3, ("b", "none"): 1})
    assert found["a"] == pytest.approx((0.5, 0.875, 2.0))
    assert found["b"] == pytest.approx((0.25, 0.25 + 0.75 * 0.75, 1 + 0.75 * 2))


def test_clearing_is_not_certain_past_a_dead_end():
    found = balances.clearing_chances({("a", "none"): 1, ("a", "stuck"): 1, ("b", "b"): 2, ("c", "none"): 4})
    assert found["a"] == (0.5, 0.5, None)
    assert found["b"] == (0.0, 0.0, None)
    assert found["c"] == (1.0, 1.0, 1.0)


def test_many_assignments_of_one_parent(spark):
    """100,000 assignments under one parent, matched in calendar bins and directly by SQL."""
    day = dt.date(2020, 1, 1)
    bridge = spark.range(100_000).selectExpr(
        "'p' AS parent_provider_id", "concat('1~', id % 50) AS provider_id", "id % 40 AS practice_id",
        "date_add(DATE '2020-01-01', CAST(id % 1500 AS INT)) AS effective_date",
        "CASE WHEN id % 700 = 1 THEN DATE '2099-12-31' WHEN id % 7 = 0 THEN NULL WHEN id % 7 = 2 THEN DATE '2019-01-01' "
        "ELSE date_add(DATE '2020-01-01', CAST(id % 1500 + id % 3 AS INT)) END AS end_date",
    )
    ar = spark.createDataFrame(
        [(day, i, f"1~{i % 60}", i % 3 or None, day + dt.timedelta(days=i * 37 % 1600), None) for i in range(300)] + [(day, 300, "1~1", 1, None, None)],
        "snapshot_date date, txn_id bigint, provider_id string, department_id bigint, post_date date, amount decimal(18,2)",
    )
    departments = spark.createDataFrame([(1, None), (2, 7)], "department_id bigint, practice_id bigint")
    providers = spark.createDataFrame([(f"1~{i}", "p" if i < 55 else None) for i in range(60)], "provider_id string, parent_provider_id string")
    lookups = spark.createDataFrame([("practice", i, None, None, None) for i in range(30)], "code_set string, code_id bigint, code string, name string, amount decimal(9,2)")
    inputs = (ar, departments, providers, bridge, lookups)
    con = duck("")
    for name, df in zip(("ar_snapshots", "departments", "providers", "provider_practices", "code_lookups"), inputs, strict=True):
        con.register(name, df.toArrow())
    sql = f"SELECT txn_id, practice_id, count(*) AS n, count(bridge_provider_id) AS held FROM ({plan.AR_PRACTICE_ATTRIBUTION_SQL}) GROUP BY 1, 2"
    found = plan.ar_practice_attribution(*inputs, bin_days=32)
    assert "_bin" not in found.columns
    counted = found.groupBy("txn_id", "practice_id").agg(
        F.count("*").alias("n"), F.count("bridge_provider_id").alias("held")
    )
    assert assert_same(counted, con, sql) > 300
