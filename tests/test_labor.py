import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from wardflow.jobs import labor as jobs
from wardflow.plans import labor as plan

CASES = [
    (jobs.labor_surgery_pain_cases, plan.LABOR_SURGERY_PAIN_CASES_SQL),
    (jobs.labor_pacu_cases, plan.LABOR_PACU_CASES_SQL),
    (jobs.labor_sterile_processing_cases, plan.LABOR_STERILE_PROCESSING_CASES_SQL),
    (jobs.labor_med_surg_transfers, plan.LABOR_MED_SURG_TRANSFERS_SQL),
    (jobs.labor_emergency_arrivals, plan.LABOR_EMERGENCY_ARRIVALS_SQL),
    (jobs.labor_gastro_arrivals, plan.LABOR_GASTRO_ARRIVALS_SQL),
    (jobs.labor_ct_units, plan.LABOR_CT_UNITS_SQL),
    (jobs.labor_mri_units, plan.LABOR_MRI_UNITS_SQL),
    (jobs.labor_ultrasound_units, plan.LABOR_ULTRASOUND_UNITS_SQL),
    (jobs.labor_unlabelled_activity, plan.LABOR_UNLABELLED_ACTIVITY_SQL),
    (jobs.labor_allocation, plan.LABOR_ALLOCATION_SQL),
    (jobs.labor_hours_by_pay_period, plan.LABOR_HOURS_BY_PAY_PERIOD_SQL),
    (jobs.labor_hours_period_change, plan.LABOR_HOURS_PERIOD_CHANGE_SQL),
    (jobs.charge_units_by_modality_month, plan.CHARGE_UNITS_BY_MODALITY_MONTH_SQL),
    (jobs.case_volume_by_location_day, plan.CASE_VOLUME_BY_LOCATION_DAY_SQL),
    (jobs.midnight_event_share, plan.MIDNIGHT_EVENT_SHARE_SQL),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, data, job, sql):
    tables = request.getfixturevalue(data)
    assert assert_same(job(spark, tables), duck(tables), sql) > 0


def test_approx_event_counts_within_five_percent(spark, sf001):
    exact = {(r[0], r[1]): r[3] for r in jobs.labor_med_surg_transfers(spark, sf001).collect()}
    approx = jobs.approx_labor_event_counts(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        assert abs(r["est_events"] - exact[(r[0], r[1])]) <= 0.05 * exact[(r[0], r[1])]


def test_forecast_is_non_negative(spark, sf001):
    rows = jobs.labor_hours_forecast(spark, sf001).collect()
    assert rows and all(r["forecast_hours"] >= 0 for r in rows)


def test_arrivals_at_any_hour_when_matched_by_day(spark):
    at = lambda hour: dt.datetime(2024, 1, 3, hour)
    events = spark.createDataFrame(
        [(1, 5, 1, at(0), 9), (2, 5, 3, at(10), 9)],
        "event_id long, encounter_id long, event_type int, event_ts timestamp_ntz, department_id long",
    )
    accounts = spark.createDataFrame([(5, plan.QUALIFYING_FACILITIES[0])], "visit_id long, discharge_facility_id long")
    departments = spark.createDataFrame([(9, "NRH EMERGENCY")], "department_id long, department_name string")
    paid = dt.date(2024, 1, 13)
    want = {"exact": {(paid, 1), (None, 1)}, "day": {(paid, 2)}}
    for day_match, rows in want.items():
        one = plan.emergency_arrivals(events, accounts, departments, day_match=day_match)
        every = plan.movement_drivers(events, accounts, departments, day_match=day_match).where("location_name is not null")
        assert {(r.pay_date, r.target_events) for r in one.collect()} == rows
        assert {(r.pay_date, r.target_events) for r in every.collect()} == rows


def test_labels_and_facilities_are_run_parameters(spark, sf001):
    """A driver alone and the allocation agree on other labels and facilities than the usual ones."""
    labels = plan.Labels(
        surgery_pain={"NRH OR": "A"}, med_surg={"SRH ICU": "B"}, emergency={"ERH EMERGENCY": "C"}, gastro={"SRH ENDOSCOPY": "D"},
        imaging={"is_ct": {"SRH CT": "E"}}, pacu=(("SRH", "F"),), sterile=(("ERH", "G"),),
    )
    one = {"facilities": (7100002, 7100003)}
    alone = [
        jobs.labor_surgery_pain_cases(spark, sf001, labels=labels.surgery_pain),
        jobs.labor_med_surg_transfers(spark, sf001, labels=labels.med_surg, **one),
        jobs.labor_emergency_arrivals(spark, sf001, labels=labels.emergency, **one),
        jobs.labor_gastro_arrivals(spark, sf001, labels=labels.gastro, **one),
        jobs.labor_ct_units(spark, sf001, labels=labels.imaging["is_ct"]),
        jobs.labor_pacu_cases(spark, sf001, labels=labels.pacu),
        jobs.labor_sterile_processing_cases(spark, sf001, labels=labels.sterile),
    ]
    listed = lambda df: df.where("location_name is not null and pay_date is not null").select("pay_date", "location_name", "target_events").collect()
    every = sorted(map(tuple, listed(jobs.labor_allocation(spark, sf001, labels=labels, **one))))
    assert every == sorted(tuple(r) for df in alone for r in listed(df))
    assert {label for _, label, _ in every} == set("ABCDEFG")
