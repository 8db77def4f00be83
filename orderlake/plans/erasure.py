"""Removing the identity of listed customers from the order lake.

Orders stay for the revenue reports; the customer's id and name go. Partitions
that hold a listed customer are first written in full beside the lake, without
the erased values, and only then take the place of the old ones. A table beside
the lake notes which copies are complete and which have been put in place, so
the next run finishes a replacement that was cut short, and no row is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.spread import join_per_key, part_by_keys
from orderlake.plans.lake_jobs import LAKE_WRITE_SQL
from orderlake.schema import UNKNOWN_CUSTOMER
from orderlake.session import work_area
from orderlake.sources import lake as lk

_STEPS = "copy string, placed boolean"


def erase_customers(spark: SparkSession, lake_path: str, customers: DataFrame, customer_label: str = UNKNOWN_CUSTOMER) -> None:
    """Set ``customer_id`` to null and the name to ``customer_label`` in all rows of the listed ``customers(customer_id)``.

    Ids match exactly; null and unknown ids change nothing. Partitions without a
    listed customer are not written again. The lake must not be written by
    others meanwhile.
    """
    finish_erasure(spark, lake_path)
    listed = customers.where("customer_id IS NOT NULL").select("customer_id").distinct().withColumn("_listed", F.lit(True))
    lake = lk.stored_rows(spark, lake_path)
    held = join_per_key(lake.where("customer_id IS NOT NULL").groupBy(lk.PARTITION, "customer_id").count(), listed, ["customer_id"])
    touched = lk.partitions_of(held)
    if not touched:
        return
    # The files of the lake hold one partition each, so rows of other customers are written by the tasks that read them.
    found, others = part_by_keys(lake.where(lk.in_partitions(touched)), held.select("customer_id").distinct(), "customer_id")
    marked = join_per_key(found, listed, ["customer_id"], "left")
    erased = marked.withColumns(
        {
            "customer_id": F.when(F.col("_listed").isNull(), F.col("customer_id")),
            "customer_name": F.when(F.col("_listed").isNull(), F.col("customer_name")).otherwise(F.lit(customer_label)),
        }
    )
    copy = work_area(spark, "erasure")
    rows = erased.select(*lake.columns).hint("rebalance", lk.PARTITION).unionByName(others)
    rows.write.partitionBy(*_levels(lake)).parquet(copy)
    _note(spark, lake_path, copy, placed=False)
    finish_erasure(spark, lake_path)


def finish_erasure(spark: SparkSession, lake_path: str) -> None:
    """Put complete copies that an interrupted run left behind in the place of the partitions they replace."""
    spark.createDataFrame([], _STEPS).write.mode("ignore").parquet(_steps(lake_path))
    steps = spark.read.schema(_STEPS).parquet(_steps(lake_path))
    for row in steps.groupBy("copy").agg(F.bool_or("placed").alias("placed")).where("NOT placed").collect():
        rows = lk.stored_rows(spark, row["copy"])
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*_levels(rows)).parquet(lake_path)
        _note(spark, lake_path, row["copy"], placed=True)


def _levels(rows: DataFrame) -> list[str]:
    return [lk.PARTITION, *([lk.BATCH] if lk.BATCH in rows.columns else [])]


def _steps(lake_path: str) -> str:
    return f"{lake_path.rstrip('/')}-erasures"


def _note(spark: SparkSession, lake_path: str, copy: str, placed: bool) -> None:
    spark.createDataFrame([(copy, placed)], _STEPS).coalesce(1).write.mode("append").parquet(_steps(lake_path))


# Reference SQL (DuckDB, over a view named ``transactions``): a new lake after CUST-4242 is erased.
_LISTED = "customer_id IS NOT DISTINCT FROM 'CUST-4242'"
CUSTOMER_ERASURE_SQL = f"""
SELECT * REPLACE (CASE WHEN {_LISTED} THEN NULL ELSE customer_id END AS customer_id,
                  CASE WHEN {_LISTED} THEN '{UNKNOWN_CUSTOMER}' ELSE customer_name END AS customer_name)
FROM ({LAKE_WRITE_SQL})"""
