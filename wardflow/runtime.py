"""Session-level settings the jobs rely on.

Jobs that write tables (metric loads, census history, stream sinks, lineage
cuts) place their working data under the shared folder the cluster names in
``spark.checkpoint.dir``.  The library never invents a machine-local folder on
a cluster: when the setting is missing it only fills it in for local-mode
sessions, as used in tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``)."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="wardflow-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint()`` usable and returns the folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a new folder under the checkpoint root for one run of one job; the first write creates it."""
    stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/wardflow/{purpose}/{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_timestamp(run_ts: dt.datetime | None = None) -> dt.datetime:
    """The audit time stamped on every row of one run (fixed once per run)."""
    return run_ts if run_ts is not None else dt.datetime.now().replace(microsecond=0)
