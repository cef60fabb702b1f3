"""Comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "departments providers provider_practices code_lookups ar_snapshots charge_lines surgical_cases "
    "adt_events accounts rooms bed_census denial_lines timecards lineitem part"
).split()


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return rows_of([tuple(r[c] for c in columns) for r in df.select(*columns).collect()])


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.columns
    missing = [c for c in columns if c not in got]
    assert not missing, f"oracle lacks columns {missing}"
    idx = [got.index(c) for c in columns]
    return rows_of([tuple(r[i] for i in idx) for r in rel.fetchall()])


def assert_same(df, con, sql: str, ignore: tuple[str, ...] = ()) -> int:
    """Asserts the Spark result equals the SQL result as a multiset of rows."""
    columns = [c for c in df.columns if c not in ignore]
    left = spark_rows(df, columns)
    right = duck_rows(con, sql, columns)
    if left != right:
        lset, rset = pd.Series(left).value_counts(), pd.Series(right).value_counts()
        only_l = [r for r in lset.index if lset[r] != rset.get(r, 0)][:5]
        only_r = [r for r in rset.index if rset[r] != lset.get(r, 0)][:5]
        raise AssertionError(
            f"{len(left)} spark rows vs {len(right)} oracle rows\ncolumns {columns}\n"
            f"spark-only sample {only_l}\noracle-only sample {only_r}"
        )
    return len(left)
