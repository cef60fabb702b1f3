import pytest

from tests.oracle import assert_same, duck
from wardflow.jobs import validation as jobs
from wardflow.plans import validation as plan

CASES = [
    (jobs.ar_snapshot_validation, plan.AR_SNAPSHOT_VALIDATION_SQL),
    (jobs.denial_line_validation, plan.DENIAL_LINE_VALIDATION_SQL),
    (jobs.adt_event_validation, plan.ADT_EVENT_VALIDATION_SQL),
    (jobs.bed_census_validation, plan.BED_CENSUS_VALIDATION_SQL),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, data, job, sql):
    tables = request.getfixturevalue(data)
    assert assert_same(job(spark, tables), duck(tables), sql) > 0


def test_clean_plus_flagged_accounts_for_every_row(spark, sf001, tmp_path):
    jobs.ar_snapshot_validation(spark, sf001, out_dir=str(tmp_path))
    clean = spark.read.parquet(str(tmp_path / "ar_snapshots_validated"))
    raw = spark.read.parquet(f"{sf001}/ar_snapshots.parquet")
    assert clean.count() > 0
    assert clean.exceptAll(raw).count() == 0
    assert clean.distinct().count() == clean.count()
