"""Reading the landed tables and choosing a shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table, `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Clusters set `spark.checkpoint.dir` to storage every executor can reach.
    When the session names none, the checkpoint folder is placed under the
    catalog's warehouse folder, which is shared storage by construction, and
    registered with the SparkContext so `DataFrame.checkpoint()` can use it.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local SparkContext
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    if sc is not None:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    return configured.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
