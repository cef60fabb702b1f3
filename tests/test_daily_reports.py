"""Reports that compare month ends, practices, staff hours, patient places and loads, against reference SQL."""

import pytest

from tests.oracle import duck
from wardflow.jobs import labor


def test_unplaced_timecards_are_kept_apart(spark, sf001, tmp_path):
    labor.labor_hours_worked(spark, sf001, out_dir=str(tmp_path))
    kept = {(r.timecard_id, r.reason) for r in spark.read.parquet(f"{tmp_path}/timecards_quarantine").collect()}
    cards = duck(sf001).sql("SELECT DISTINCT timecard_id, pay_date, labor_label FROM timecards").fetchall()
    unlabelled = {(i, "no_label") for i, _, label in cards if label is None}
    undated = {(i, "bad_pay_date") for i, date, _ in cards if date is None or date.count("/") != 2}
    assert unlabelled <= kept and undated <= kept
    assert {i for i, reason in kept if reason == "no_label"} == {i for i, _ in unlabelled}
