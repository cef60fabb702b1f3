"""Labor jobs over a tables folder; each returns a result set; only
the comparison with timecards writes a table, of cards that cannot be placed.

The drivers and the allocation pass their ``parameters`` on to the functions of the same
name in :mod:`wardflow.plans.labor`: ``calendar``, ``labels``, and where they apply
``facilities``, ``since`` and ``day_match``.  Arrivals and post-anaesthesia cases get a pay
date only if stamped at midnight; ``day_match="day"`` counts them at any hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import runtime
from wardflow.operators.relational import stack
from wardflow.plans import labor as plan
from wardflow.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def labor_surgery_pain_cases(spark: SparkSession, tables_dir: str, **parameters) -> DataFrame:
    t = _t(spark, tables_dir)
    return plan.surgery_pain_cases(t["surgical_cases"], t["departments"], **parameters)


def labor_pacu_cases(spark: SparkSession, tables_dir: str, **parameters) -> DataFrame:
    t = _t(spark, tables_dir)
    return plan.pacu_cases(t["surgical_cases"], t["departments"], **parameters)


def labor_sterile_processing_cases(spark: SparkSession, tables_dir: str, **parameters) -> DataFrame:
    t = _t(spark, tables_dir)
    return plan.sterile_processing_cases(t["surgical_cases"], t["departments"], **parameters)


def labor_med_surg_transfers(spark: SparkSession, tables_dir: str, **parameters) -> DataFrame:
    t = _t(spark, tables_dir)
    return plan.med_surg_transfers(t["adt_events"], t["accounts"], t["departments"], **parameters)


def approx_labor_event_counts(spark: SparkSession, tables_dir: str, **parameters) -> DataFrame:
    """The med-surg transfer driver with sketched (HLL) distinct event counts."""
    return labor_med_surg_transfers(spark, tables_dir, count="approx", **parameters).select(
        "location_id", "pay_date", "location_name", F.col("target_events").alias("est_events")
    )


def labor_emergency_arrivals(spark: SparkSession, tables_dir: str, **parameters) -> DataFrame:
    t = _t(spark, tables_dir)
    return plan.emergency_arrivals(t["adt_events"], t["accounts"], t["departments"], **parameters)


def labor_gastro_arrivals(spark: SparkSession, tables_dir: str, **parameters) -> DataFrame:
    t = _t(spark, tables_dir)
    return plan.gastro_arrivals(t["adt_events"], t["accounts"], t["departments"], **parameters)


def labor_ct_units(spark: SparkSession, tables_dir: str, **parameters) -> DataFrame:
    t = _t(spark, tables_dir)
    return plan.imaging_units(t["charge_lines"], t["departments"], "is_ct", **parameters)


def labor_mri_units(spark: SparkSession, tables_dir: str, **parameters) -> DataFrame:
    t = _t(spark, tables_dir)
    return plan.imaging_units(t["charge_lines"], t["departments"], "is_mri", **parameters)


def labor_ultrasound_units(spark: SparkSession, tables_dir: str, **parameters) -> DataFrame:
    t = _t(spark, tables_dir)
    return plan.imaging_units(t["charge_lines"], t["departments"], "is_ultrasound", **parameters)


def _activity(t: Tables) -> tuple[DataFrame, ...]:
    return t["surgical_cases"], t["adt_events"], t["accounts"], t["charge_lines"], t["departments"]


def labor_allocation(spark: SparkSession, tables_dir: str, **parameters) -> DataFrame:
    t = _t(spark, tables_dir)
    return plan.labor_allocation(*_activity(t), t["code_lookups"], **parameters)


def labor_unlabelled_activity(spark: SparkSession, tables_dir: str, labels: plan.Labels = plan.LABELS, **parameters) -> DataFrame:
    """Activity that gets no staff hours because its department has no label, with the label list's most similar name."""
    t = _t(spark, tables_dir)
    return plan.unlabelled_activity(stack(*plan.drivers(*_activity(t), labels=labels, **parameters)), t["departments"], labels)


def labor_hours_by_pay_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.hours_by_pay_period(labor_allocation(spark, tables_dir))


def labor_hours_period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.hours_period_change(labor_hours_by_pay_period(spark, tables_dir))


def labor_hours_forecast(spark: SparkSession, tables_dir: str, horizon: int = 4) -> DataFrame:
    return plan.hours_forecast(labor_hours_by_pay_period(spark, tables_dir), horizon)


def charge_units_by_modality_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.charge_units_by_modality_month(_t(spark, tables_dir)["charge_lines"])


def case_volume_by_location_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.case_volume_by_location_day(_t(spark, tables_dir)["surgical_cases"])


def midnight_event_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.midnight_event_share(_t(spark, tables_dir)["adt_events"])


def labor_midnight_undercount(spark: SparkSession, tables_dir: str, **parameters) -> DataFrame:
    """Staff hours that exact midnight matching misses, per pay date and label."""
    t = _t(spark, tables_dir)
    return plan.midnight_undercount(
        t["surgical_cases"], t["adt_events"], t["accounts"], t["departments"], t["code_lookups"], **parameters
    )


def labor_hours_worked(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expected against worked hours; cards without a usable date or label go to a quarantine table in ``out_dir``."""
    cards = plan.checked_timecards(_t(spark, tables_dir)["timecards"])
    out_dir = out_dir or runtime.run_folder(spark, "timecards")
    flagged = cards.where(F.size("reasons") > 0).select("*", F.explode("reasons").alias("reason")).drop("paid", "reasons")
    flagged.write.mode("overwrite").parquet(f"{out_dir}/timecards_quarantine")
    return plan.hours_worked(labor_hours_by_pay_period(spark, tables_dir), cards)
