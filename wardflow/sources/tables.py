"""Reading warehouse tables.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``.  Known source tables are read with their declared schema
(:mod:`wardflow.schemas`), so column pruning and filter pushdown reach the
Parquet scan and a type drift fails loudly.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scans one Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root)["rooms"]``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        schema = schemas.source_schema(name) if name in schemas.SOURCES else None
        return read_table(self.spark, table_path(self.root, name), schema)

    def path(self, name: str) -> str:
        return table_path(self.root, name)


def code_set(lookups: DataFrame, name: str) -> DataFrame:
    """Rows of one code set of ``code_lookups``, one row per ``code_id``.

    ``(code_set, code_id)`` identifies a lookup row; copies are dropped so a
    lookup join can never fan out.
    """
    from pyspark.sql import functions as F

    return (
        lookups.where(F.col("code_set") == name)
        .select("code_id", "code", "name", "amount")
        .dropDuplicates(["code_id"])
    )
