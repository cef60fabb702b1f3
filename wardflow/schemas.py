"""Declared schemas of the source tables and of the tables the jobs write.

Sources are read with these schemas instead of inference, so a delivery whose
types drift fails at the scan rather than deep inside a job.  Output schemas
fix column names, order and types; rows are always bound to them by name.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    parsed = T.DataType.fromDDL(ddl)
    assert isinstance(parsed, T.StructType)
    return parsed


MONEY = "decimal(18,2)"

SOURCES: dict[str, str] = {
    "departments": "department_id bigint, department_name string, site_code string, care_area string, "
    "practice_id bigint",
    "providers": "provider_id string, parent_provider_id string, provider_name string, provider_type string",
    "provider_practices": "parent_provider_id string, provider_id string, practice_id bigint, "
    "effective_date date, end_date date",
    "code_lookups": "code_set string, code_id bigint, code string, name string, amount decimal(9,2)",
    "ar_snapshots": "snapshot_date date, txn_id bigint, source_id int, post_date date, service_date date, "
    f"age_days int, location_id bigint, department_id bigint, provider_id string, payer_id string, amount {MONEY}, "
    "loaded_ts timestamp_ntz",
    "charge_lines": "charge_id bigint, department_id bigint, service_ts timestamp_ntz, billing_type string, "
    "txn_type string, status string, units int, is_ct string, is_mri string, is_ultrasound string, "
    f"procedure_code string, charge_amount {MONEY}, posted_ts timestamp_ntz",
    "surgical_cases": "case_id bigint, location_id bigint, service_ts timestamp_ntz, log_status string, "
    "patient_id bigint, procedure_text string, updated_ts timestamp_ntz",
    "adt_events": "event_id bigint, source_id int, encounter_id bigint, patient_id bigint, event_type int, "
    "event_subtype string, event_ts timestamp_ntz, department_id bigint, location_id bigint, room_id bigint, "
    "transfer_from string, transfer_to string, recorded_ts timestamp_ntz",
    "accounts": "account_id bigint, visit_id bigint, patient_id bigint, account_number string, "
    "admit_ts timestamp_ntz, discharge_ts timestamp_ntz, discharge_facility_id bigint, loa_status string, "
    "accommodation_id bigint, registration_type_id bigint",
    "rooms": "room_id bigint, room_name string, location_id bigint, source_id int, is_licensed int",
    "bed_census": "census_ts timestamp_ntz, room_code string, bed_code string, visit_id bigint",
    "denial_lines": "denial_id bigint, payment_txn_id bigint, charge_txn_id bigint, procedure_id bigint, "
    "patient_id bigint, location_id bigint, department_id bigint, billing_provider_id bigint, "
    "service_provider_id bigint, payer_id bigint, plan_id bigint, diagnosis_id bigint, reason_code_id bigint, "
    "charge_post_date date, charge_service_date date, post_date date, complete_date date, "
    "invoice_number string, category string, cause string, root_cause string, reason_group string, "
    "resolution_category string, status string, is_primary int, is_first int, days_to_close int, "
    f"denied_amount {MONEY}, recovery_amount {MONEY}, adjustment_amount {MONEY}, billed_amount {MONEY}",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
    "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
    "l_shipdate timestamp_ntz",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
}

METRIC_VALUES = (
    "metric_id int, metric_date date, source_id int, location_id bigint, department_id bigint, "
    "provider_id string, practice_id bigint, payer_id string, service_line string, "
    "report_group_1 string, report_group_2 string, report_group_3 string, report_group_4 string, "
    "report_group_5 string, report_group_6 string, report_group_7 string, "
    f"numerator {MONEY}, denominator {MONEY}, metric_value {MONEY}, updated_ts timestamp_ntz"
)

#: Source rows behind each month of a metric and the load that last wrote it.
METRIC_MONTHS = "metric_date date, source_rows bigint, fingerprint decimal(38,0), load_number int"

DENIALS = (
    "denial_id bigint, transaction_id string, charge_id string, charge_post_date date, "
    "charge_service_date date, procedure_id string, patient_id string, location_id string, "
    "department_id string, billing_provider_id string, service_provider_id string, payer_id string, "
    "plan_id string, procedure_code string, diagnosis_id bigint, invoice_number string, reason_code string, "
    "reason_description string, category string, cause string, root_cause string, reason_group string, "
    "resolution_category string, status string, is_primary int, is_first int, post_date date, "
    f"complete_date date, days_to_close int, denied_amount {MONEY}, recovery_amount {MONEY}, "
    f"adjustment_amount {MONEY}, billed_amount {MONEY}, updated_ts timestamp_ntz"
)

LABOR = "pay_date date, location_name string, target_events bigint, labor_target decimal(18,2), " \
    "stats_hours decimal(18,2)"

LABOR_DRIVER = "location_id bigint, pay_date date, location_name string, target_events bigint, " \
    "labor_target decimal(18,2)"

CENSUS_HISTORY = (
    "census_id string, source_id int, census_date date, census_midnight timestamp_ntz, location_id bigint, "
    "room_id bigint, patient_id bigint, visit_id bigint, account_number string, admit_ts timestamp_ntz, "
    "discharge_ts timestamp_ntz, service_line string, level_of_care string, is_licensed int, is_admit int, "
    "is_loa_begin int, is_loa int, is_loa_return int, is_discharge int, is_active int, census_count int, "
    "count_override int, count_override_ts timestamp_ntz, updated_ts timestamp_ntz"
)

ADT_PIVOT = (
    "visit_date_id string, encounter_id bigint, event_date date, source_id int, location_id bigint, "
    "room_id bigint, is_admit bigint, is_loa_begin bigint, is_loa_return bigint, is_discharge bigint, "
    "transfer_to string, transfer_from string, discharge_ts timestamp_ntz"
)


def source_schema(name: str) -> T.StructType:
    return _schema(SOURCES[name])


def schema(ddl: str) -> T.StructType:
    """StructType of a DDL column list."""
    return _schema(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in _schema(ddl).fields]
