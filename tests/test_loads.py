import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.jobs import census as census_jobs
from wardflow.jobs import receivables as ar_jobs
from wardflow.sinks.tables import ParquetTable, _FileSystem

RUN = dt.datetime(2024, 3, 16, 1, 0, 0)


def _metric_rows(spark, rows):
    cols = schemas.column_names(schemas.METRIC_VALUES)
    data = [dict.fromkeys(cols) | r for r in rows]
    return spark.createDataFrame([tuple(d[c] for c in cols) for d in data], schemas.METRIC_VALUES)


def test_window_reload_scope(spark, tmp_path):
    table = ar_jobs.metric_table(spark, str(tmp_path / "metrics"))
    seed = _metric_rows(spark, [
        {"metric_id": 12, "metric_date": dt.date(2024, 2, 1), "report_group_1": "other metric"},
        {"metric_id": 11, "metric_date": dt.date(2023, 12, 1), "report_group_1": "before window"},
        {"metric_id": 11, "metric_date": None, "report_group_1": "no date"},
        {"metric_id": 11, "metric_date": dt.date(2024, 5, 1), "report_group_1": "after run date"},
    ])
    table.append(seed)
    new = _metric_rows(spark, [{"metric_id": 11, "metric_date": dt.date(2024, 1, 1), "report_group_1": "new"}])
    for _ in range(2):
        ar_jobs.load_ar_aging(table, new, dt.date(2024, 3, 15))
        got = sorted(r[0] for r in table.read().select("report_group_1").collect())
        assert got == ["before window", "new", "no date", "other metric"]


def test_failed_load_leaves_table_as_it_was(spark, tmp_path):
    table = ar_jobs.metric_table(spark, str(tmp_path / "metrics"))
    table.append(_metric_rows(spark, [{"metric_id": 11, "metric_date": dt.date(2024, 1, 1), "report_group_1": "x"}]))
    bad = _metric_rows(spark, [{"metric_id": 11, "metric_date": dt.date(2024, 2, 1)}]).withColumn(
        "report_group_1", F.expr("raise_error('source failed')")
    )
    with pytest.raises(Exception):
        ar_jobs.load_ar_aging(table, bad, dt.date(2024, 3, 15))
    assert [r[0] for r in table.read().select("report_group_1").collect()] == ["x"]


def _census_rows(spark, rows):
    cols = schemas.column_names(schemas.CENSUS_HISTORY)
    data = [dict.fromkeys(cols) | r for r in rows]
    return spark.createDataFrame([tuple(d[c] for c in cols) for d in data], schemas.CENSUS_HISTORY)


def test_census_day_replace_and_retire(spark, tmp_path):
    table = census_jobs.history_table(spark, str(tmp_path / "history"))
    d = dt.date
    table.append(_census_rows(spark, [
        {"census_id": "a", "source_id": 3, "census_date": d(2024, 6, 9), "is_active": 0},
        {"census_id": "b", "source_id": 3, "census_date": d(2024, 6, 10), "is_active": 1},
        {"census_id": "c-old", "source_id": 3, "census_date": d(2024, 6, 11), "is_active": 1},
        {"census_id": "e", "source_id": 4, "census_date": d(2024, 6, 10), "is_active": 1},
    ]))
    today = _census_rows(spark, [{"census_id": "c-new", "source_id": 3, "census_date": d(2024, 6, 11), "is_active": 1}])
    for _ in range(2):
        census_jobs.load_census_day(table, today, d(2024, 6, 11), 3)
        got = {(r.census_id, r.is_active) for r in table.read().collect()}
        assert got == {("a", 0), ("b", 0), ("c-new", 1), ("e", 1)}


def test_full_refresh_with_no_rows_empties_table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "t"), "k bigint, v string")
    table.full_refresh(spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string"))
    assert table.read().count() == 2
    table.full_refresh(spark.createDataFrame([], "k bigint, v string"))
    assert table.read().count() == 0


def test_append_binds_by_name(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "t"), "k bigint, v string")
    table.append(spark.createDataFrame([("a", 1)], "v string, k int"))
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]


class Killed(BaseException):
    """Stands for a driver that ends in the middle of a load."""


@pytest.mark.parametrize("moves", range(5))
def test_killed_load_is_undone_by_the_next_reader(spark, tmp_path, monkeypatch, moves):
    columns = "k bigint, part int"
    path = str(tmp_path / "t")
    table = ParquetTable(spark, path, columns, partition_by=("part",))
    table.append(spark.createDataFrame([(1, 1), (2, 2), (3, 3)], columns))
    before = {(1, 1), (2, 2), (3, 3)}
    move, done = _FileSystem.move, []

    def move_until_killed(self, src, dst):
        if "_swap-" not in dst:
            if len(done) == moves:
                raise Killed
            done.append(dst)
        move(self, src, dst)

    monkeypatch.setattr(_FileSystem, "move", move_until_killed)
    with pytest.raises(Killed):  # two partitions leave, three arrive
        table.load(spark.createDataFrame([(10, 1), (20, 2), (40, 4)], columns), drop=lambda p: p["part"] < 3)
    monkeypatch.undo()
    afresh = ParquetTable(spark, path, columns, partition_by=("part",))
    assert {tuple(r) for r in afresh.read().collect()} == before
    afresh.load(spark.createDataFrame([(10, 1)], columns), drop=lambda p: p["part"] == 1)
    assert {tuple(r) for r in afresh.read().collect()} == {(10, 1), (2, 2), (3, 3)}


def test_failed_move_leaves_table_as_it_was(spark, tmp_path, monkeypatch):
    table = ParquetTable(spark, str(tmp_path / "t"), "k bigint")
    table.append(spark.createDataFrame([(1,)], "k bigint"))
    move = _FileSystem.move

    def refuse_new_files(self, src, dst):
        if "_staging-" in src:
            raise OSError("no space")
        move(self, src, dst)

    monkeypatch.setattr(_FileSystem, "move", refuse_new_files)
    with pytest.raises(OSError):
        table.full_refresh(spark.createDataFrame([(2,)], "k bigint"))
    assert [r.k for r in table.read().collect()] == [1]


def test_stored_census_is_in_room_order(spark, tmp_path):
    path = str(tmp_path / "history")
    rooms = [(i * 7) % 50 for i in range(50)]
    day = dt.date(2024, 6, 11)
    rows = _census_rows(spark, [{"census_id": str(r), "source_id": 3, "census_date": day, "room_id": r} for r in rooms]).coalesce(1)
    census_jobs.load_census_day(census_jobs.history_table(spark, path), rows, day, 3)
    stored = [r.room_id for r in spark.read.parquet(f"{path}/source_id=3/census_date=2024-06-11").collect()]
    assert stored == sorted(rooms)


def test_partitions_get_few_files_from_many_tasks(spark, tmp_path):
    path = str(tmp_path / "t")
    table = ParquetTable(spark, path, "id bigint, part int", partition_by=("part",))
    rows = spark.range(4000).select("id", (F.col("id") % 20).cast("int").alias("part")).repartition(16)
    table.append(rows)
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(files) <= 20 + tasks
    assert sorted(map(tuple, table.read().collect())) == [(i, i % 20) for i in range(4000)]
