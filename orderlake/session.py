"""Shared-storage helpers: where jobs stage data, and how they cut lineage.

On a cluster, intermediate tables must live on storage every executor can
reach. The session names that place in ``spark.checkpoint.dir``; jobs read it
from the session. Only a ``local[...]`` session without the setting gets a
fresh scratch folder of its own, since there the driver's disk is the
executors' disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")


def work_area(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/orderlake/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint on shared storage.

    Used where a small intermediate is read several times; a lost executor
    then re-reads the checkpoint instead of recomputing from the raw scan.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a Parquet table in a fresh shared folder and read back.

    For large intermediates read several times: readers take only the columns
    they need, and a lost executor re-reads files.
    """
    spark = df.sparkSession
    path = work_area(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
