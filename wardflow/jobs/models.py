"""Prediction jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans import models as plan
from wardflow.sources.tables import Tables


def denial_recovery_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.denial_recovery_scores(Tables(spark, tables_dir)["denial_lines"])


def length_of_stay_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.los_predictions(t["adt_events"], t["accounts"])
