"""Later reports against reference SQL, components of long chains, forecasts and time zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wardflow.jobs import census, denials, labor, measures, receivables
from wardflow.operators.graph import connected_components
from wardflow.plans import census as census_plan
from wardflow.plans import denials as denials_plan
from wardflow.plans import labor as labor_plan
from wardflow.plans import receivables as receivables_plan

REPORTS = [
    (denials.denial_write_off_trend, denials_plan.DENIAL_WRITE_OFF_TREND_SQL),
    (receivables.ar_days_outstanding, receivables_plan.AR_DAYS_OUTSTANDING_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", REPORTS)
def test_report_equals_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


def test_long_chain_is_one_component(spark):
    order = [(i * 77) % 200 for i in range(200)]
    rows = connected_components(spark.createDataFrame(list(zip(order, order[1:])) + [(500, 500), (600, None)], "src long, dst long")).collect()
    labels = {r.node: r.component_id for r in rows if r.node is not None}
    assert labels == {**dict.fromkeys(range(200), 0), 500: 500, 600: 600}


def test_forecasts_lie_after_the_data(spark, sf001):
    latest = max(r.pay_date for r in labor.labor_hours_by_pay_period(spark, sf001).collect())
    rows = labor.labor_hours_forecast(spark, sf001).collect()
    assert {r.pay_date for r in rows} == {latest + dt.timedelta(days=14 * i) for i in range(1, 5)}
    latest = max(r.census_date for r in census.unit_occupancy_daily(spark, sf001).collect())
    rows = census.census_forecast(spark, sf001).collect()
    assert {r.forecast_date for r in rows} == {latest + dt.timedelta(days=i) for i in range(1, 8)}


def test_run_time_is_stored_as_given_in_any_time_zone(spark, sf001):
    stamp = dt.datetime(2024, 3, 10, 2, 30)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = denials.denials_fact(spark, sf001, run_ts=stamp).selectExpr("cast(updated_ts as string) as t").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.t == "2024-03-10 02:30:00"


def test_grain_totals_cover_every_period(spark, sf001):
    rows = measures.cumulative_units_by_grain(spark, sf001).collect()
    assert {r.grain for r in rows} == {"day", "month", "quarter", "year", "total"}


def test_forecast_errors_on_held_out_periods(spark, sf001):
    """The last week of beds, at most a tenth worse than each unit's mean, and the last two pay periods, within half of the hours."""
    beds = census.unit_occupancy_daily(spark, sf001).persist()
    cut = max(r.census_date for r in beds.select("census_date").distinct().collect()) - dt.timedelta(days=7)
    guessed = {(r.location_id, r.forecast_date): r.forecast_occupied_beds for r in census_plan.occupancy_forecast(beds.where(F.col("census_date") <= cut)).collect()}
    means = {r.location_id: r.m for r in beds.where(F.col("census_date") <= cut).groupBy("location_id").agg(F.avg("occupied_beds").alias("m")).collect()}
    held = beds.where(F.col("census_date") > cut).collect()
    assert len(held) == len(guessed)
    error = sum(abs(r.occupied_beds - guessed[r.location_id, r.census_date]) for r in held)
    assert error <= 1.1 * sum(abs(r.occupied_beds - means[r.location_id]) for r in held)
    hours = labor.labor_hours_by_pay_period(spark, sf001).where("stats_hours is not null").persist()
    cut = max(r.pay_date for r in hours.collect()) - dt.timedelta(days=28)
    ahead = {(r.location_name, r.pay_date): r.forecast_hours for r in labor_plan.hours_forecast(hours.where(F.col("pay_date") <= cut), 2).collect()}
    held = [r for r in hours.where(F.col("pay_date") > cut).collect() if (r.location_name, r.pay_date) in ahead]
    total = sum(float(r.stats_hours) for r in held)
    assert held and sum(abs(float(r.stats_hours) - ahead[r.location_name, r.pay_date]) for r in held) < 0.5 * total
