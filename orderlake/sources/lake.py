"""The order lake: cleaned rows as Parquet, one folder per category.

Writing replaces the whole lake (static overwrite). Before the write, a
``rebalance`` hint on the partition column lets adaptive execution cut a
large category into several tasks of the advisory size, so a hot category
becomes several files instead of one straggler, and a small one is not
scattered over every task; a per-file row cap bounds every file. Readers always pass the declared schema, so a
category such as ``007`` stays text and an empty lake still has columns.
Null and empty categories share Hive's default partition folder and read
back as null; ``/``, ``&`` and spaces in names round-trip unchanged.

A lake fed by a stream has a second folder level, the micro-batch that brought
the rows, so that a repeated batch replaces its own files. Readers don't see it.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.schema import LAKE_SCHEMA

PARTITION = "category"


BATCH = "batch"
COMPACTED = -1  # the batch folder of compacted rows; a stream counts its batches from 0
MAX_RECORDS_PER_FILE = 5_000_000

def write_lake(
    cleaned: DataFrame, path: str, partition_column: str = PARTITION, max_records_per_file: int = MAX_RECORDS_PER_FILE
) -> None:
    """Write cleaned rows as Parquet partitioned by ``partition_column``, replacing all earlier content.

    ``max_records_per_file`` caps every file, so even a category that lands
    in one task is spread over several files.
    """
    (
        cleaned.hint("rebalance", partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(partition_column)
        .parquet(path)
    )


def stored_rows(spark: SparkSession, path: str, schema: StructType = LAKE_SCHEMA) -> DataFrame:
    """The lake's rows, with their ``batch`` if the lake is fed by a stream."""
    return spark.read.schema(schema).parquet(path)


def read_lake(
    spark: SparkSession,
    path: str,
    categories: Sequence[str] | None = None,
    schema: StructType = LAKE_SCHEMA,
    partition_column: str = PARTITION,
) -> DataFrame:
    """The lake with its declared schema; a category list becomes a partition filter.

    The filter on the partition column is evaluated against folder names
    (``PartitionFilters`` in the plan), so other categories' files are never
    opened. Names match exactly; null never matches.
    """
    df = stored_rows(spark, path, schema).drop(BATCH)
    if categories is not None:
        df = df.where(F.col(partition_column).isin(list(categories)))
    return df


def lake_partitions(lake: DataFrame, partition_column: str = PARTITION) -> DataFrame:
    """Distinct partition values, numbered from 1 in ascending order with null first.

    Only the partition column is selected, so the scan reads no data pages;
    the numbering window runs over one row per partition.
    """
    parts = lake.select(partition_column).distinct()
    order = Window.orderBy(F.asc_nulls_first(partition_column))
    return parts.withColumn("position", F.row_number().over(order).cast("int"))


def partition_row_counts(lake: DataFrame, partition_column: str = PARTITION) -> DataFrame:
    """Rows of every status per partition, largest first."""
    return (
        lake.groupBy(partition_column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.desc("row_count"), F.asc_nulls_first(partition_column))
    )


def dataset_profile(lake: DataFrame) -> DataFrame:
    """One row per column: name, short type name, position, table rows and column count.

    The row count is one aggregate over Parquet footers; the column list
    comes from the schema as literals.
    """
    fields = lake.schema.fields
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(i + 1).alias("column_position"),
        )
        for i, f in enumerate(fields)
    ]
    return lake.agg(F.count(F.lit(1)).alias("total_rows")).select(
        F.inline(F.array(*rows)), "total_rows", F.lit(len(fields)).alias("total_columns")
    )


# CSV options that keep text exactly: no trimming, RFC 4180 quote doubling, UTC microsecond timestamps.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, max_records_per_file: int = 500_000) -> None:
    """Headered UTF-8 CSV, text quoted where needed and never trimmed; replaces ``path``.

    Quoted text may hold line breaks, so a file can't be split and is read by one
    task. ``max_records_per_file`` therefore caps every file, unless ``single_file`` is asked for.
    """
    out = df.coalesce(1) if single_file else df
    cap = 0 if single_file else max_records_per_file
    out.write.mode("overwrite").option("maxRecordsPerFile", cap).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV written by ``write_csv``, bound to ``schema``; empty text reads as null."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def export_preview(lake: DataFrame, path: str, n: int = 50) -> None:
    """Write the first ``n`` lake rows (by order_id, ingested_at, net_revenue) as one headered CSV file."""
    first = lake.orderBy(
        F.asc_nulls_first("order_id"), F.asc_nulls_first("ingested_at"), F.asc_nulls_first("net_revenue")
    ).limit(n)
    write_csv(first, path, single_file=True)


def in_partitions(values: Sequence[str | None], partition_column: str = PARTITION) -> Column:
    """Filter on a list of partition values, where None selects the default (null) partition."""
    named = [v for v in values if v is not None]
    cond = F.col(partition_column).isin(named) if named else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(partition_column).isNull()
    return cond


def replace_partitions(
    spark: SparkSession,
    lake_path: str,
    new_rows: DataFrame,
    staging_path: str,
    affected: Sequence[str | None] = (),
    partition_column: str = PARTITION,
    schema: StructType = LAKE_SCHEMA,
    kept: DataFrame | None = None,
) -> None:
    """Replace the lake partitions present in ``new_rows`` with those rows.

    ``kept`` are further rows of these partitions, as read from the lake. Their
    files already hold one partition each, so the tasks that read them write
    them again, once, and only ``new_rows`` are shuffled and staged.

    ``affected`` lists partitions that may lose all their rows (pass it when
    rows can move out of a partition); each of them that ends up empty is
    removed.

    The new rows are first written to ``staging_path``. A dynamic overwrite
    then swaps the affected partition folders after all rows are written, which
    is why it may read ``kept`` from them. A failure while computing rows leaves
    the lake untouched, and other partitions are never rewritten. A dynamic
    overwrite cannot empty a partition, so one
    that has no rows left is overwritten by itself with an empty table. Rows
    of a lake fed by a stream keep the ``batch`` they carry.
    """
    levels = [partition_column, *([BATCH] if BATCH in new_rows.columns else [])]
    cols = [*[f.name for f in schema.fields], *levels[1:]]
    new_rows.select(*cols).hint("rebalance", partition_column).write.mode("overwrite").partitionBy(*levels).parquet(staging_path)
    staged = stored_rows(spark, staging_path, schema)
    emptied = set(affected) - set(partitions_of(staged, partition_column)) if affected else set()
    if emptied and kept is not None:
        emptied -= set(partitions_of(kept.where(in_partitions(list(emptied), partition_column)), partition_column))
    lake = stored_rows(spark, lake_path, schema)
    file = F.col("_metadata.file_path")
    gone = lake.where(in_partitions(list(emptied), partition_column)).select(F.regexp_extract(file, "^(.*)/[^/]*$", 1)).distinct()
    folders = [unquote(r[0]) for r in gone.collect()] if emptied else []
    rows = staged if kept is None else staged.select(*cols).unionByName(kept.select(*cols))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*levels).parquet(lake_path)
    for folder in folders:
        staged.drop(*levels).limit(0).write.mode("overwrite").parquet(folder)


def partitions_of(rows: DataFrame, partition_column: str = PARTITION) -> list[str | None]:
    """Distinct partition values of ``rows``: one small list, bounded by the lake's partition count."""
    return [r[0] for r in rows.select(partition_column).distinct().collect()]


def compact_lake(
    spark: SparkSession,
    lake_path: str,
    staging_path: str,
    target_bytes: int = 128 * 1024 * 1024,
    partition_column: str = PARTITION,
    schema: StructType = LAKE_SCHEMA,
) -> None:
    """Rewrite each partition into at most one file per ``target_bytes`` of its data (at least one).

    Partition sizes come from the scan's ``_metadata`` column (file sizes,
    no data pages read). The files to write are numbered across partitions, and
    a hash of its content sends each row to one of its partition's files. Every
    file has a task of its own, so no task is left with several of them. The
    lake is copied to ``staging_path`` as it is before it is replaced, so rows
    are shuffled once.

    A lake fed by a stream is compacted between runs of the stream, after one
    that ended without an error; the next run appends to the compacted rows.
    """
    lake = stored_rows(spark, lake_path, schema)
    streamed = BATCH in lake.columns
    sizes = (
        lake.select(partition_column, F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_s"))
        .distinct()
        .groupBy(partition_column)
        .agg(F.sum("_s").alias("_bytes"))
        .select(
            partition_column,
            F.greatest(F.lit(1), F.floor(F.col("_bytes") / F.lit(target_bytes))).cast("int").alias("_files"),
        )
    )
    plan, total_files = [], 0
    for partition, files in sizes.collect():
        plan.append((partition, files, total_files))
        total_files += files
    cols = [f.name for f in schema.fields]

    lake.select(*cols).write.mode("overwrite").parquet(staging_path)
    copied = spark.read.schema(schema).parquet(staging_path)
    numbered = spark.createDataFrame(plan, f"_partition {schema[partition_column].dataType.simpleString()}, _files int, _first int")
    keyed = copied.join(F.broadcast(numbered), F.col(partition_column).eqNullSafe(F.col("_partition")))
    file = F.col("_first") + F.pmod(F.xxhash64(*cols), F.col("_files")).cast("int")
    compacted = keyed.repartitionById(max(1, total_files), file).select(*cols)
    if streamed:
        compacted = compacted.withColumn(BATCH, F.lit(COMPACTED))
    compacted.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        partition_column, *([BATCH] if streamed else [])
    ).parquet(lake_path)
