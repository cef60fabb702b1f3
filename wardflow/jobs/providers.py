"""Provider hierarchy and bridge diagnostics over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans import providers as plan
from wardflow.sources.tables import Tables


def provider_bridge_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.bridge_overlaps(Tables(spark, tables_dir)["provider_practices"])


def provider_hierarchy_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.hierarchy_roots(Tables(spark, tables_dir)["providers"])
