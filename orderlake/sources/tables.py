"""Readers of the order tables with declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schema import CATALOG_SCHEMA, CSV_LINES_SCHEMA, EVENT_SCHEMA, RAW_SCHEMA, STATUS_UPDATE_SCHEMA


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The order feed: 13 columns, one row per order line as it arrived."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_status_updates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATUS_UPDATE_SCHEMA).parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Shop events; times stored without a zone are read as UTC."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)
