import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wardflow.jobs import denials as jobs
from wardflow.plans import denials as plan
from wardflow.sources.remote import balanced_cuts, cut_predicates, read_sliced, slice_predicates

RUN_TS = dt.datetime(2024, 7, 1, 3, 0, 0)

CASES = [
    (jobs.denials_by_payer_month, plan.DENIALS_BY_PAYER_MONTH_SQL),
    (jobs.denial_reason_summary, plan.DENIAL_REASON_SUMMARY_SQL),
    (jobs.denial_top_reasons_per_payer, plan.DENIAL_TOP_REASONS_PER_PAYER_SQL),
    (jobs.denial_days_to_close_stats, plan.DENIAL_DAYS_TO_CLOSE_STATS_SQL),
    (jobs.denied_charges_match, plan.DENIED_CHARGES_MATCH_SQL),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, data, job, sql):
    tables = request.getfixturevalue(data)
    assert assert_same(job(spark, tables), duck(tables), sql) > 0


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_denials_fact(spark, request, data):
    tables = request.getfixturevalue(data)
    df = jobs.denials_fact(spark, tables, run_ts=RUN_TS)
    assert assert_same(df, duck(tables), plan.DENIALS_FACT_SQL, ignore=("updated_ts",)) > 0


def test_full_refresh_replaces_and_survives_failure(spark, sf001, tmp_path):
    target = str(tmp_path / "denials")
    first = jobs.denials_fact(spark, sf001, run_ts=RUN_TS, target=target)
    n = first.count()
    again = jobs.denials_fact(spark, sf001, run_ts=RUN_TS, target=target)
    assert again.count() == n
    table = jobs.denials_table(spark, target)
    broken = table.read().selectExpr("*", "raise_error('boom') AS denial_id_x").drop("denial_id") \
        .withColumnRenamed("denial_id_x", "denial_id")
    with pytest.raises(Exception):
        table.full_refresh(broken)
    assert table.read().count() == n
    table.full_refresh(table.read().limit(0))
    assert table.read().count() == 0


def test_quantile_sketch_within_one_percent(spark, sf001):
    """At least the asked share of days, less one percent, is no larger than the sketch's answer, and no less is."""
    days = duck(sf001).sql(
        "SELECT reason_group, list(days_to_close) FROM (SELECT DISTINCT * FROM denial_lines) "
        "WHERE lower(rtrim(status)) = 'closed' AND days_to_close IS NOT NULL GROUP BY 1"
    ).fetchall()
    exact = {r["reason_group"]: r["closed_count"] for r in jobs.denial_days_to_close_stats(spark, sf001).collect()}
    approx = {r["reason_group"]: r for r in jobs.approx_days_to_close_quantiles(spark, sf001).collect()}
    assert approx.keys() == exact.keys() == dict(days).keys()
    for group, listed in days:
        found = approx[group]
        assert found["closed_count"] == exact[group]
        for share, value in ((0.5, found["p50"]), (0.9, found["p90"])):
            below, upto = (sum(test(d) for d in listed) / len(listed) for test in (lambda d: d < value, lambda d: d <= value))
            assert below - 0.01 <= share <= upto + 0.01


@pytest.mark.parametrize("lo,hi,n", [(1, 100, 7), (5, 5, 3), (1, 3, 10), (-50, 1000, 16)])
def test_slices_cover_each_key_once(lo, hi, n):
    preds = slice_predicates("k", lo, hi, n)
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE TABLE t AS SELECT range AS k FROM range({lo - 5}, {hi + 5}) UNION ALL SELECT NULL")
    total = sum(con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchall()[0][0] for p in preds)
    assert total == con.execute("SELECT count(*) FROM t").fetchall()[0][0]


def test_extract_is_the_same_multiset(spark, sf001):
    df = jobs.remote_denials_extract(spark, sf001)
    src = spark.read.parquet(f"{sf001}/denial_lines.parquet")
    assert df.count() == src.count()
    assert df.exceptAll(src).count() == 0 and src.exceptAll(df).count() == 0


def test_slices_of_an_uneven_key_are_balanced(spark):
    """Ids that get ever sparser, with a gap and NULLs: each row is in one slice, none of which is above twice the mean."""
    keys = spark.range(20_000).selectExpr("CASE WHEN id % 1000 = 7 THEN NULL ELSE CAST(pow(id, 3) / 1000 AS BIGINT) + id + IF(id > 9000, 1000000000, 0) END AS k", "id")
    cuts = balanced_cuts(keys, "k", 16)
    assert len(cuts) == 15 and cuts == sorted(set(cuts))
    counts = [keys.where(p).count() for p in cut_predicates("k", cuts)]
    assert sum(counts) == 20_000 and max(counts) <= 2 * 20_000 / 16
    parts = read_sliced(keys, "k", 16).groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n"), F.min("k"), F.max("k")).orderBy("p").collect()
    assert [r.n for r in parts] == counts
    assert balanced_cuts(keys.where("k is null"), "k", 16) == balanced_cuts(keys, "k", 1) == []
    assert read_sliced(keys.limit(0), "k", 4).count() == 0
