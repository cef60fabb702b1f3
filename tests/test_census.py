import pytest

from tests.oracle import assert_same, duck
from wardflow.jobs import census as jobs
from wardflow.plans import census as plan

CASES = [
    (jobs.adt_daily_event_pivot, plan.ADT_DAILY_EVENT_PIVOT_SQL, ()),
    (jobs.census_vacated_beds, plan.CENSUS_VACATED_BEDS_SQL, ()),
    (jobs.census_open_bed_rows, plan.CENSUS_OPEN_BED_ROWS_SQL, ("updated_ts",)),
    (jobs.census_discharge_rows, plan.CENSUS_DISCHARGE_ROWS_SQL, ("updated_ts",)),
    (jobs.room_census_day, plan.ROOM_CENSUS_DAY_SQL, ("updated_ts",)),
    (jobs.census_prior_day_match, plan.CENSUS_PRIOR_DAY_MATCH_SQL, ()),
    (jobs.census_history_days, plan.CENSUS_HISTORY_DAYS_SQL, ("updated_ts",)),
    (jobs.census_backfill_restart, plan.CENSUS_BACKFILL_RESTART_SQL, ()),
    (jobs.unit_occupancy_daily, plan.UNIT_OCCUPANCY_DAILY_SQL, ()),
    (jobs.occupancy_rate_licensed, plan.OCCUPANCY_RATE_LICENSED_SQL, ()),
    (jobs.census_by_service_line, plan.CENSUS_BY_SERVICE_LINE_SQL, ()),
    (jobs.bed_turnover_daily, plan.BED_TURNOVER_DAILY_SQL, ()),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, data, job, sql, ignore):
    tables = request.getfixturevalue(data)
    assert assert_same(job(spark, tables), duck(tables), sql, ignore=ignore) > 0
