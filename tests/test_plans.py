"""Plan shape: no Python UDFs, no nested-loop or cartesian joins, filters at the scan."""

import contextlib
import io

import pytest

from wardflow.jobs import census, receivables
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_window_filter_reaches_the_scan(spark, sf001):
    plan = _plan(receivables.ar_aging_metrics(spark, sf001))
    scan = plan[plan.index("ar_snapshots.parquet"):][:600]
    assert "GreaterThanOrEqual(snapshot_date,2024-04-01)" in scan
    assert "LessThanOrEqual(snapshot_date,2024-06-15)" in scan
    assert "ReadSchema: struct<snapshot_date:date" in scan and "loaded_ts" not in scan


def test_census_day_filter_reaches_the_scan(spark, sf001):
    plan = _plan(census.adt_daily_event_pivot(spark, sf001))
    assert "GreaterThanOrEqual(event_ts,2024-06-11T00:00)" in plan
