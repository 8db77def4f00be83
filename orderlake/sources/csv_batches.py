"""Raw daily CSV batch files, given as one row per physical line.

Files arrive as lines (``file_name, line_no, line``). Parsing runs on
executors with Spark's own CSV parser (``from_csv``) bound to the declared
12-column schema, so a batch of any size is read in parallel and no line is
ever collected. Fields bind by position, as the raw CSV reader does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.schema import RAW_CSV_COLUMNS, RAW_CSV_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "nanValue": "NaN",
}
EXPECTED_HEADER = ",".join(RAW_CSV_COLUMNS)
_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_CSV_COLUMNS])

# Strict field shapes used by the quarantine check.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_WHOLE = r"^[+-]?[0-9]+$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _body(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def _field_count(body: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counted."""
    outside_quotes = F.regexp_replace(body, '"[^"]*"', "")
    return F.size(F.split(outside_quotes, ",", -1))


def header_ok(first_line: Column) -> Column:
    """Header equals the declared column list, after dropping a byte-order mark and ignoring case."""
    text = F.lower(F.regexp_replace(_body(first_line), "^﻿", ""))
    return F.coalesce(text == F.lit(EXPECTED_HEADER.lower()), F.lit(False))


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("line_no") > 1) & (_body(F.col("line")) != F.lit("")))


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: whether its header is exact, and the number of non-blank data lines."""
    return lines.groupBy("file_name").agg(
        header_ok(F.max(F.when(F.col("line_no") == 1, F.col("line")))).alias("header_ok"),
        F.count_if((F.col("line_no") > 1) & (_body(F.col("line")) != F.lit(""))).alias("data_lines"),
    )


def _typed(body: Column) -> Column:
    return F.from_csv(body, RAW_CSV_SCHEMA.simpleString(), PARSE_OPTIONS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line typed permissively: unparsable or empty fields are null, short lines padded.

    Header lines (line 1) and blank lines are skipped; repeated lines are kept.
    """
    data = _data_lines(lines)
    parsed = data.select("file_name", "line_no", _typed(_body(F.col("line"))).alias("_r"))
    return parsed.select(
        "file_name",
        "line_no",
        *[
            (F.when(F.col(f"_r.{c}") != F.lit(""), F.col(f"_r.{c}")) if isinstance(t, StringType) else F.col(f"_r.{c}")).alias(c)
            for c, t in ((f.name, f.dataType) for f in RAW_CSV_SCHEMA.fields)
        ],
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed fields, its raw text and the first problem found (``reason``).

    ``reason`` is ``header`` (the file's header is not exact), ``field_count``
    (not 12 fields), ``bad_value`` (a non-empty number or time field of the
    wrong shape; NaN is not a decimal), ``missing_id`` (empty order id), or
    null for a clean line. The header check is one row per file, joined
    back by file name.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_file"), header_ok(F.col("line")).alias("_header_ok")
    )
    data = _data_lines(lines).withColumn("_body", _body(F.col("line")))
    text = F.from_csv(F.col("_body"), _TEXT_SCHEMA.simpleString(), {"mode": "PERMISSIVE", "escape": '"'})
    data = data.withColumn("_t", text).withColumn("_r", _typed(F.col("_body")))
    data = data.join(headers, data["file_name"] == headers["_file"], "left")

    def bad(name: str, pattern: str) -> Column:
        v = F.col(f"_t.{name}")
        return v.isNotNull() & (v != F.lit("")) & ~v.rlike(pattern)

    bad_time = F.col("_t.order_timestamp")
    bad_ts = bad_time.isNotNull() & (bad_time != F.lit("")) & (
        ~bad_time.rlike(_TIMESTAMP) | F.try_to_timestamp(bad_time, F.lit(TIMESTAMP_FORMAT)).isNull()
    )
    reason = (
        F.when(~F.coalesce(F.col("_header_ok"), F.lit(False)), F.lit("header"))
        .when(_field_count(F.col("_body")) != F.lit(len(RAW_CSV_COLUMNS)), F.lit("field_count"))
        .when(bad("unit_price", _DECIMAL) | bad("discount_percent", _DECIMAL) | bad("quantity", _WHOLE) | bad_ts, F.lit("bad_value"))
        .when(F.col("_t.order_id").isNull() | (F.col("_t.order_id") == F.lit("")), F.lit("missing_id"))
    )
    typed = [
        (F.when(F.col(f"_r.{f.name}") != F.lit(""), F.col(f"_r.{f.name}")) if isinstance(f.dataType, StringType) else F.col(f"_r.{f.name}")).alias(f.name)
        for f in RAW_CSV_SCHEMA.fields
    ]
    return data.select("file_name", "line_no", "line", reason.alias("reason"), *typed)


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines with a problem, with the reason: the quarantine table."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def clean_lines(classified: DataFrame) -> DataFrame:
    """Typed rows of the lines without a problem: the raw table passed on to cleaning."""
    return classified.where(F.col("reason").isNull()).select("file_name", "line_no", *RAW_CSV_COLUMNS)


# Reference SQL (DuckDB, over a view named ``csv_lines``) for the header check.
CSV_HEADER_CHECK_SQL = f"""
SELECT file_name,
  COALESCE(lower(CASE WHEN starts_with(h, chr(65279)) THEN substr(h, 2) ELSE h END) = '{EXPECTED_HEADER.lower()}', false)
    AS header_ok,
  data_lines
FROM (SELECT file_name,
        regexp_replace(max(line) FILTER (WHERE line_no = 1), '\\r$', '') AS h,
        COUNT(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') AS data_lines
      FROM csv_lines GROUP BY file_name)"""
