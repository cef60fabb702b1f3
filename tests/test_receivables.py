import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from wardflow.jobs import receivables as jobs
from wardflow.plans import receivables as plan

RUN_TS = dt.datetime(2024, 6, 16, 2, 0, 0)

CASES = [
    (jobs.ar_practice_attribution, plan.AR_PRACTICE_ATTRIBUTION_SQL),
    (jobs.ar_unattributed_balances, plan.AR_UNATTRIBUTED_BALANCES_SQL),
    (jobs.ar_practice_fanout_audit, plan.AR_PRACTICE_FANOUT_AUDIT_SQL),
    (jobs.ar_age_buckets, plan.AR_AGE_BUCKETS_SQL),
    (jobs.ar_aging_trend_monthly, plan.AR_AGING_TREND_MONTHLY_SQL),
    (jobs.ar_balance_by_payer_bucket, plan.AR_BALANCE_BY_PAYER_BUCKET_SQL),
    (jobs.ar_credit_balances, plan.AR_CREDIT_BALANCES_SQL),
    (jobs.ar_snapshot_day_keys, plan.AR_SNAPSHOT_DAY_KEYS_SQL),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, data, job, sql):
    tables = request.getfixturevalue(data)
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_aging_metrics_match_reference_sql(spark, request, data):
    tables = request.getfixturevalue(data)
    df = jobs.ar_aging_metrics(spark, tables, run_ts=RUN_TS)
    n = assert_same(df, duck(tables), plan.AR_AGING_METRICS_SQL, ignore=("updated_ts",))
    assert n > 0
    assert {r[0] for r in df.select("updated_ts").distinct().collect()} == {RUN_TS}


def test_heavy_payers_match_a_plain_count(spark, sf001):
    sql = """SELECT payer_id, count(*) AS est_rows FROM ar_snapshots WHERE payer_id IS NOT NULL GROUP BY 1
             HAVING count(*) >= 0.02 * (SELECT count(*) FROM ar_snapshots)"""
    assert assert_same(jobs.approx_top_payers_by_ar(spark, sf001), duck(sf001), sql) > 0


def test_successive_loads_leave_each_month_once(spark, sf001):
    """March from the load in May, later months from those in June, and nothing twice."""
    later = plan.AR_AGING_METRICS_SQL
    march = later.replace("DATE '2024-04-01' AND DATE '2024-06-15'", "DATE '2024-03-01' AND DATE '2024-03-31'")
    assert march != later
    assert_same(jobs.ar_metric_window_reload(spark, sf001), duck(sf001), f"SELECT * FROM ({march}) UNION ALL SELECT * FROM ({later})", ignore=("updated_ts",))
