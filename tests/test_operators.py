import datetime as dt

from pyspark.sql import functions as F

from wardflow.functions import aging_bucket, composite_key, day_key, label_exact, label_like, norm_eq, source_key
from wardflow.functions.dates import lookback_start, pay_date
from wardflow.operators.relational import flag, mark_in, not_in, stack_distinct, us_date, zero_or_missing


def test_not_in_is_null_aware(spark):
    rooms = spark.createDataFrame([("r1",), ("r2",), (None,)], "name string")
    some = spark.createDataFrame([("r1",)], "name string")
    none = spark.createDataFrame([], "name string")
    assert sorted(r[0] for r in not_in(rooms, "name", some, "name").collect()) == ["r2"]
    assert sorted((r[0] or "") for r in not_in(rooms, "name", none, "name").collect()) == ["", "r1", "r2"]


def test_mark_in_never_duplicates(spark):
    rows = spark.createDataFrame([("r1",), ("r2",), (None,)], "name string")
    values = spark.createDataFrame([("r1",), ("r1",)], "name string")
    got = sorted((r[0] or "", r[1]) for r in mark_in(rows, "name", values, "name", "hit").collect())
    assert got == [("", False), ("r1", True), ("r2", False)]


def test_scalar_helpers(spark):
    df = spark.createDataFrame(
        [(1, "1/5/2023", " Posted ", None, dt.date(2024, 3, 15))],
        "id long, txt string, status string, n int, d date",
    )
    r = df.select(
        us_date(F.col("txt")).alias("us"),
        norm_eq("status", "posted ").alias("posted"),
        flag(F.col("n") > 0).alias("flag"),
        zero_or_missing(F.col("n")).alias("zero"),
        day_key("d").alias("key"),
        source_key("5~", F.col("n")).alias("sk"),
        composite_key("id", "d").alias("ck"),
    ).first()
    assert r.us == dt.date(2023, 1, 5) and r.posted is False and r.flag == 0 and r.zero is True
    assert r.key == "2024-15-03" and r.sk == "5~" and r.ck == "1|2024-03-15"
    assert lookback_start("2024-03-15", 1) == dt.date(2024, 1, 1)


def test_buckets_labels_and_pay_dates(spark):
    ages = spark.createDataFrame([(a,) for a in (-1, None, 0, 30, 31, 60, 61, 90, 91, 120, 121)], "age int")
    got = [r[0] for r in ages.select(aging_bucket("age")).collect()]
    assert got == [None, None, "0-30", "0-30", "31-60", "31-60", "61-90", "61-90", "91-120", "91-120", "121+"]
    names = spark.createDataFrame([("SRH ICU ",), ("nrh or",), ("x",)], "n string")
    assert [r[0] for r in names.select(label_exact("n", {"SRH ICU": "ICU South", "NRH OR": "Surgery North"})).collect()] \
        == ["ICU South", "Surgery North", None]
    assert [r[0] for r in names.select(label_like("n", [("srh", "S"), ("icu", "I")])).collect()] == ["S", None, None]
    days = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 14),), (dt.date(2023, 1, 15),),
                                  (dt.date(2024, 6, 29),), (dt.date(2024, 6, 30),)], "d date")
    got = [r[0] for r in days.select(pay_date("d", "2023-01-01", "2024-06-29")).collect()]
    assert got == [dt.date(2023, 1, 14), dt.date(2023, 1, 14), dt.date(2023, 1, 28), dt.date(2024, 6, 29), None]


def test_stack_distinct_removes_copies_inside_inputs(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(1,), (2,)], "x int")
    assert sorted(r[0] for r in stack_distinct(a, b).collect()) == [1, 2]
