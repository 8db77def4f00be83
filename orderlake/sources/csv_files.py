"""Raw order CSV files: headered UTF-8 text with the fixed 12-column schema.

Columns bind by position and the schema is declared, never inferred. Reading
is permissive: empty or unparsable fields become null, short rows are padded
and extra fields ignored. Timestamps are ``yyyy-MM-dd HH:mm:ss`` in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.schema import RAW_CSV_SCHEMA

RAW_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
RAW_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampFormat": RAW_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def read_raw_csv(
    spark: SparkSession, path: str, schema: StructType = RAW_CSV_SCHEMA, enforce_header: bool = False
) -> DataFrame:
    """Raw order rows from headered CSV files under ``path``.

    With ``enforce_header`` the header names are checked against the schema
    (Spark's ``enforceSchema=false``) instead of binding purely by position.
    """
    reader = spark.read.schema(schema).options(**RAW_CSV_OPTIONS)
    if enforce_header:
        reader = reader.option("enforceSchema", "false")
    return reader.csv(path)


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Raw rows as headered CSV that ``read_raw_csv`` reads back; replaces ``path``."""
    df.write.mode("overwrite").options(**RAW_CSV_OPTIONS).csv(path)
