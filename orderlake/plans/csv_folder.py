"""The daily load of a folder of CSV batch files: new files only, each line accounted for.

A run reads the files that no earlier run has loaded. Bad lines go to the
quarantine table, the others are cleaned and added to the lake beside what is
there, and the reports are built anew over all files. The record of loaded files
becomes visible together with their rows, so a file is loaded exactly once even
if a run fails in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.money import exact_sum
from orderlake.operators.cleaning import clean_transactions
from orderlake.plans.batch_job import revenue_reports
from orderlake.schema import RAW_CSV_COLUMNS, lake_schema
from orderlake.session import staged
from orderlake.sources.csv_batches import classify_lines, clean_lines, quarantine
from orderlake.sources.versions import VersionedLake, Version

LOADED_FILES = "file_name string, data_lines bigint, quarantined_lines bigint, invalid_rows bigint, loaded_rows bigint, revenue double"
QUARANTINE = "file_name string, line_no int, reason string, line string"


def csv_orders_lake(spark: SparkSession, root: str) -> VersionedLake:
    """The lake that ``load_new_files`` keeps under ``root``."""
    return VersionedLake(spark, f"{root}/csv-orders", lake_schema(with_arrival=False))


def loaded_files(lake: VersionedLake, version: Version | None = None) -> DataFrame:
    """One row per loaded file: its lines, what became of them, and the revenue of its rows."""
    return lake.table("files", LOADED_FILES, version or lake.version(), since=1).drop("version")


def quarantined_lines(lake: VersionedLake) -> DataFrame:
    """The bad lines of all loaded files, with reasons."""
    return lake.table("quarantine", QUARANTINE, lake.version(), since=1).drop("version")


def load_new_files(spark: SparkSession, folder: str, root: str) -> Version:
    """Load the files below ``folder`` that aren't loaded yet into the lake under ``root``.

    A file is known by its full path, and must be complete once it has its name.
    Without new files nothing is written. Any error ends the run and leaves the
    lake as it was.
    """
    lake = csv_orders_lake(spark, root)
    last = lake.version()
    found = spark.read.option("recursiveFileLookup", True).format("binaryFile").load(folder)
    found = found.select(F.col("_metadata.file_path").alias("file_name"))
    new = [r["file_name"] for r in found.join(loaded_files(lake, last), "file_name", "left_anti").collect()]
    if not new:
        return last

    lines = staged(numbered_lines(spark, folder, new), "new-lines")
    classified = staged(classify_lines(lines), "classified-lines")
    rows = clean_transactions(clean_lines(classified).select("file_name", *RAW_CSV_COLUMNS))
    version = lake.write(rows)
    lake.write_table("quarantine", quarantine(classified), version)
    lake.write_table("files", _accounts(spark, new, classified, rows), version)
    for name, report in revenue_reports(lake.rows(version)).items():
        lake.write_table(f"reports/{name}", report, version)
    return lake.commit(version)


def numbered_lines(spark: SparkSession, folder: str, files: list[str]) -> DataFrame:
    """``file_name, line_no, line`` of the listed ``files`` below ``folder``, numbered from 1.

    A large file is read in blocks. Lines are numbered within their block, and
    each block continues where the ones before it end.
    """
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").schema("line string").text(folder)
    text = text.where(F.col("_metadata.file_path").isin(files)).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "line",
    )
    block = Window.partitionBy("file_name", "block")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = text.groupBy("file_name", "block").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = text.withColumn("within", F.row_number().over(block.orderBy("place"))).join(before, ["file_name", "block"])
    return numbered.select("file_name", (F.col("before") + F.col("within")).cast("int").alias("line_no"), "line")


def _accounts(spark: SparkSession, files: list[str], classified: DataFrame, rows: DataFrame) -> DataFrame:
    """What became of the lines of each of ``files``, those without data lines included."""
    lines = classified.groupBy("file_name").agg(F.count("*").alias("data_lines"), F.count("reason").alias("quarantined_lines"))
    loaded = rows.groupBy("file_name").agg(F.count("*").alias("loaded_rows"), exact_sum(F.col("net_revenue")).alias("revenue"))
    names = spark.createDataFrame([(f,) for f in files], "file_name string")
    counts = ["data_lines", "quarantined_lines", "loaded_rows"]
    table = names.join(lines, "file_name", "left").join(loaded, "file_name", "left").fillna(0, counts)
    invalid = F.col("data_lines") - F.col("quarantined_lines") - F.col("loaded_rows")
    return table.select("file_name", "data_lines", "quarantined_lines", invalid.alias("invalid_rows"), "loaded_rows", "revenue")
