"""Running-total report jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans import measures as plan
from wardflow.sources.tables import Tables


def cumulative_units_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.cumulative_units_monthly(t["lineitem"], t["part"])


def cumulative_units_by_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.cumulative_units_by_grain(Tables(spark, tables_dir)["lineitem"])


def cumulative_charge_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.cumulative_charge_units(Tables(spark, tables_dir)["charge_lines"])


def cumulative_denied_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.cumulative_denied_amount(Tables(spark, tables_dir)["denial_lines"])
