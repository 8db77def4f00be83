"""Reading the corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import work_area


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Later readers start from the written table, so a lost executor costs a
    re-read and never a recomputation of what came before.
    """
    path = work_area(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, counts: DataFrame, keys: list[str], frequent: int = 4096) -> DataFrame:
    """``rows`` joined with ``counts``, one row per value of ``keys`` with its number ``n`` of rows.

    Values that hold more than one row in ``frequent`` are fewer than
    ``frequent``. They are broadcast, so their rows stay where they are; only
    the rest is shuffled. ``n`` is left out. Both tables are read twice, so
    they should be stored ones.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") * frequent > total
    often = F.broadcast(counts.where(hot).drop("n"))
    rest = rows.join(often.select(*keys), keys, "left_anti").join(counts.where(~hot).drop("n"), keys)
    return rows.join(often, keys).unionByName(rest)
