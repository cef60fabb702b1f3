"""Practice attribution on a small made-up provider hierarchy."""

import datetime as dt

import pytest

from wardflow.plans import receivables as plan

JAN = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def dims(spark):
    departments = spark.createDataFrame(
        [(1, 2), (2, None), (3, 9)], "department_id bigint, practice_id bigint"
    )
    providers = spark.createDataFrame([("A", "P"), ("S", "P")], "provider_id string, parent_provider_id string")
    bridge = spark.createDataFrame(
        [("P", "A", 1, JAN, dt.date(2024, 1, 31)), ("P", "S", 2, dt.date(2024, 1, 15), dt.date(2024, 2, 29))],
        "parent_provider_id string, provider_id string, practice_id bigint, effective_date date, end_date date",
    )
    lookups = spark.createDataFrame(
        [("practice", 1, "PR1", "one", None), ("practice", 2, "PR2", "two", None)],
        "code_set string, code_id bigint, code string, name string, amount decimal(9,2)",
    )
    return departments, providers, bridge, lookups


CASES = [
    ("A", 2, 10, {1: 100}),
    ("A", 2, 31, {1: 100, 2: 100}),
    ("A", 1, 31, {2: 200}),
    ("S", 1, 31, {2: 100}),
    ("S", 2, 31, {2: 100}),
    ("S", 2, 10, {None: 100}),
    ("A", 3, 10, {None: 100}),
    ("Z", 1, 10, {2: 100}),
]


@pytest.mark.parametrize("provider,department,day,expected", CASES)
def test_practice_cases(spark, dims, provider, department, day, expected):
    ar = spark.createDataFrame(
        [(provider, department, dt.date(2024, 1, day), 100)],
        "provider_id string, department_id bigint, post_date date, amount int",
    )
    rows = plan.attribute_practice(ar, *dims, shared_providers=("S",)).collect()
    got: dict = {}
    for r in rows:
        got[r["practice_id"]] = got.get(r["practice_id"], 0) + r["amount"]
    assert got == expected
