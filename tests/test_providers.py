import pandas as pd
import pytest

from tests.oracle import assert_same, duck
from wardflow.jobs import providers as jobs
from wardflow.plans import providers as plan


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_overlaps_match_reference_sql(spark, request, data):
    tables = request.getfixturevalue(data)
    df = jobs.provider_bridge_overlaps(spark, tables)
    assert assert_same(df, duck(tables), plan.PROVIDER_BRIDGE_OVERLAPS_SQL) > 0


def _roots_brute_force(providers: pd.DataFrame) -> dict:
    parent = dict(zip(providers.provider_id, providers.parent_provider_id))
    out = {}
    for pid in parent:
        seen, cur, depth = {pid}, pid, 0
        while True:
            nxt = parent.get(cur)
            if nxt is None or pd.isna(nxt) or nxt == cur or nxt not in parent:
                out[pid] = (cur, depth, False)
                break
            if nxt in seen:
                out[pid] = (None, None, True)
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
    return out


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_roots_match_brute_force(spark, request, data):
    tables = request.getfixturevalue(data)
    expected = _roots_brute_force(pd.read_parquet(f"{tables}/providers.parquet"))
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.provider_hierarchy_roots(spark, tables).collect()}
    assert got == expected
    assert any(v[2] for v in got.values())


def test_roots_on_made_up_chain_with_loop(spark):
    rows = [("a", "a"), ("b", "a"), ("c", "b"), ("d", None), ("e", "zz"), ("x", "y"), ("y", "x"), ("z", "x")]
    df = spark.createDataFrame(rows, "provider_id string, parent_provider_id string")
    got = {r[0]: tuple(r[1:]) for r in plan.hierarchy_roots(df).collect()}
    assert got["c"] == ("a", 2, False) and got["d"] == ("d", 0, False) and got["e"] == ("e", 0, False)
    assert got["z"] == (None, None, True) and got["x"] == (None, None, True)
