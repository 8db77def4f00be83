"""Data-quality reports over the raw order feed and its side tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, TimestampType

from orderlake.functions import to_cents, utc_date
from orderlake.operators.cleaning import CLEAN_TRANSACTIONS_SQL, VALID_ROWS_SQL, valid_rows
from orderlake.operators.reports import DAILY_REVENUE_SQL
from orderlake.operators.spread import ROWS_PER_TASK, equal_rows_together, join_per_key
from orderlake.schema import KNOWN_STATUSES, RAW_COLUMNS, RAW_SCHEMA

_BLANK = r"^\s+$"
_EDGE_SPACE = r"^\s+|\s+$"


def column_quality_report(raw: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Per column: rows, nulls, empty and blank text, and exact distinct non-null values.

    The rows are unpivoted into (column, value) pairs, values compared as
    text (doubles normalized so -0.0 equals 0.0 and every NaN is one value,
    times as instants). An empty table still has a row of zeros per column.
    One aggregation counts each distinct pair, partially inside each task, and
    a second folds the pairs into one row per column. That moves one narrow
    pair per distinct value and task through the shuffle, instead of copying
    every row once per distinct count. The first step takes about
    ``rows_per_task`` rows in a task, since it keeps most values in memory.
    """
    text = {f.name for f in raw.schema.fields if isinstance(f.dataType, StringType)}

    def as_text(f) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        if isinstance(f.dataType, TimestampType):
            c = F.unix_micros(c)
        return c.cast("string")

    pairs = F.array(
        *[
            F.struct(F.lit(i + 1).alias("pos"), as_text(f).alias("v"))
            for i, f in enumerate(raw.schema.fields)
        ]
    )
    counted = (
        equal_rows_together(raw, rows_per_task)
        .select(F.inline(pairs))
        .groupBy("pos", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_column = counted.groupBy("pos").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.col("v") == F.lit(""), F.col("n")).otherwise(0)).alias("_empty"),
        F.sum(F.when(F.col("v").rlike(_BLANK), F.col("n")).otherwise(0)).alias("_blank"),
        F.count("v").alias("distinct_count"),
    )
    every = raw.sparkSession.range(1, len(raw.columns) + 1).select(F.col("id").cast("int").alias("pos"))
    per_column = every.join(per_column, "pos", "left").na.fill(0)
    names = F.element_at(F.array(*[F.lit(c) for c in raw.columns]), F.col("pos"))
    is_text = F.element_at(F.array(*[F.lit(c in text) for c in raw.columns]), F.col("pos"))
    return per_column.select(
        names.alias("column_name"),
        F.col("pos").cast("int").alias("column_position"),
        "total_rows",
        "null_count",
        F.when(is_text, F.col("_empty")).alias("empty_count"),
        F.when(is_text, F.col("_blank")).alias("blank_count"),
        "distinct_count",
    )


def duplicate_order_report(raw: DataFrame) -> DataFrame:
    """Order ids held by two or more rows, with copies, distinct versions, arrival span and statuses.

    Versions are told apart by a 128-bit hash of the whole row, nulls included,
    so only the id, the reported columns and the hash are shuffled. Copies of a
    version are counted inside every task first.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in raw.columns])
    content = [F.xxhash64(F.lit(part), nulls, *raw.columns).alias(f"_content_{part}") for part in (0, 1)]
    rows = raw.where(F.col("order_id").isNotNull()).select("order_id", "ingested_at", "order_status", *content)
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("order_id")
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.array_sort(F.collect_set("order_status")).alias("statuses"),
        )
        .where(F.col("copies") >= 2)
    )


def customer_name_conflicts(raw: DataFrame) -> DataFrame:
    """Customers recorded under two or more distinct non-empty names."""
    named = raw.where(
        F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull() & (F.col("customer_name") != F.lit(""))
    )
    return (
        named.groupBy("customer_id", "customer_name")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("name_count"),
            F.array_sort(F.collect_list("customer_name")).alias("names"),
            F.sum("_rows").alias("rows"),
        )
        .where(F.col("name_count") >= 2)
    )


def price_outliers(raw: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Valid rows whose price is more than ``tolerance`` x the product's exact median price away from it.

    ``median`` keeps a value-to-count map per group, so its memory follows the
    number of distinct prices of a product, not its row count. The medians
    (one row per product) are joined back without gathering a product's rows.
    """
    rows = valid_rows(raw).where(~F.isnan("unit_price"))
    keys = ["category", "product_name"]
    medians = rows.groupBy(*keys).agg(F.median("unit_price").alias("median_price"))
    far = F.abs(F.col("unit_price") - F.col("median_price")) > F.lit(tolerance) * F.col("median_price")
    columns = ["order_id", *keys, "unit_price", "ingested_at"]
    return join_per_key(rows.select(*columns), medians, keys).where(far).select(*columns, "median_price")


def status_variant_report(raw: DataFrame) -> DataFrame:
    """Status values other than the four known ones, with rows and the known status they likely mean."""
    status = F.col("order_status")
    known = F.array(*[F.lit(s) for s in KNOWN_STATUSES])
    canonical = F.upper(F.regexp_replace(F.col("raw_status"), _EDGE_SPACE, ""))
    return (
        raw.where(status.isNull() | ~status.isin(*KNOWN_STATUSES))
        .groupBy(status.alias("raw_status"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", F.when(F.array_contains(known, canonical), canonical))
    )


def orphan_status_updates(updates: DataFrame, raw: DataFrame) -> DataFrame:
    """Status updates naming an order id the feed has never carried (exact match).

    The feed's ids are made distinct first (partial aggregation), so an id
    repeated many times does not pile up in one task of the anti-join.
    """
    seen = raw.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return updates.join(seen, "order_id", "left_anti").select(*updates.columns)


def late_arrival_report(raw: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Rows, late rows and the largest arrival lag in hours per UTC order day."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("order_timestamp")
    return (
        raw.where(F.col("order_timestamp").isNotNull())
        .groupBy(utc_date(F.col("order_timestamp")).alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lag > F.lit(late_after_hours * 3_600_000_000)).alias("late_rows"),
            (F.max(lag) / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
        )
    )


def anomalous_days(daily: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``threshold`` population standard deviations from the daily mean.

    ``daily`` is the daily revenue report, one row per day. The mean and the
    variance come from exact integer sums of the days' cents (count, sum and
    sum of squares), so they do not depend on how days meet in a shuffle;
    the window spans the small per-day table.
    """
    cents = to_cents(F.col("revenue"))
    days = daily.where(F.col("order_date").isNotNull() & cents.isNotNull()).select(
        "order_date", "revenue", cents.cast("decimal(38,0)").alias("_c")
    )
    everything = Window.partitionBy()
    n = F.count(F.lit(1)).over(everything).cast("decimal(38,0)")
    total = F.sum("_c").over(everything)
    squares = F.sum(F.col("_c") * F.col("_c")).over(everything)
    stats = days.select(
        "order_date",
        "revenue",
        F.col("_c").cast("double").alias("_x"),
        (total.cast("double") / n.cast("double")).alias("_mean"),
        F.sqrt((n * squares - total * total).cast("double") / (n * n).cast("double")).alias("_sd"),
    )
    return stats.where(
        (F.col("_sd") > 0) & (F.abs(F.col("_x") - F.col("_mean")) > F.lit(threshold) * F.col("_sd"))
    ).select("order_date", "revenue", ((F.col("_x") - F.col("_mean")) / F.col("_sd")).alias("z_score"))


def catalog_price_check(cleaned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cleaned rows that disagree with the catalog: unknown product, wrong category or price out of range.

    The catalog is a dimension table (one row per product); Spark broadcasts
    it when its measured size is under the broadcast threshold and otherwise
    plans a shuffle join.
    """
    cat = catalog.select(
        F.col("product_name").alias("_p"),
        F.col("category").alias("_cat"),
        F.col("min_price").alias("_min"),
        F.col("max_price").alias("_max"),
    )
    j = cleaned.join(cat, cleaned["product_name"] == cat["_p"], "left")
    price = F.col("unit_price")
    issue = (
        F.when(F.col("_p").isNull(), F.lit("unknown_product"))
        .when(F.col("category").isNull() | (F.col("category") != F.col("_cat")), F.lit("category_mismatch"))
        .when(F.isnan(price) | (price < F.col("_min")) | (price > F.col("_max")), F.lit("price_out_of_range"))
    )
    return (
        j.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("order_id", "category", "product_name", "unit_price", "ingested_at", "issue")
    )


# Reference SQL (DuckDB, over views named ``transactions``, ``status_updates`` and ``catalog``).
_TEXT_COLUMNS = [f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, StringType)]


def _column_quality_part(i: int, name: str) -> str:
    text = name in _TEXT_COLUMNS
    empty = f"COUNT(*) FILTER (WHERE {name} = '')" if text else "CAST(NULL AS BIGINT)"
    blank = f"COUNT(*) FILTER (WHERE regexp_matches({name}, '^\\s+$'))" if text else "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{name}' AS column_name, {i + 1} AS column_position, COUNT(*) AS total_rows, "
        f"COUNT(*) FILTER (WHERE {name} IS NULL) AS null_count, {empty} AS empty_count, {blank} AS blank_count, "
        f"COUNT(DISTINCT {name}) AS distinct_count FROM transactions"
    )


COLUMN_QUALITY_REPORT_SQL = " UNION ALL ".join(_column_quality_part(i, n) for i, n in enumerate(RAW_COLUMNS))

DUPLICATE_ORDER_REPORT_SQL = """
SELECT order_id, COUNT(*) AS copies, COUNT(DISTINCT (customer_id, customer_name, city, category, product_name,
    unit_price, quantity, discount_percent, payment_method, order_status, order_timestamp, ingested_at)) AS versions,
  MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last_ingested_at,
  COALESCE(list_sort(list_distinct(list(order_status) FILTER (WHERE order_status IS NOT NULL))), []) AS statuses
FROM transactions WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) >= 2"""

CUSTOMER_NAME_CONFLICTS_SQL = """
SELECT customer_id, COUNT(DISTINCT customer_name) AS name_count, list_sort(list_distinct(list(customer_name))) AS names,
  COUNT(*) AS rows
FROM transactions WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND customer_name <> ''
GROUP BY customer_id HAVING COUNT(DISTINCT customer_name) >= 2"""

PRICE_OUTLIERS_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_ROWS_SQL}) WHERE NOT isnan(unit_price)),
m AS (SELECT category, product_name, quantile_cont(unit_price, 0.5) AS median_price FROM v GROUP BY ALL)
SELECT v.order_id, v.category, v.product_name, v.unit_price, v.ingested_at, m.median_price
FROM v JOIN m ON v.category IS NOT DISTINCT FROM m.category AND v.product_name IS NOT DISTINCT FROM m.product_name
WHERE abs(v.unit_price - m.median_price) > 0.5 * m.median_price"""

STATUS_VARIANT_REPORT_SQL = """
SELECT order_status AS raw_status, COUNT(*) AS rows,
  CASE WHEN upper(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) IN ('COMPLETED', 'CANCELLED', 'RETURNED', 'PENDING')
    THEN upper(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) END AS canonical
FROM transactions
WHERE order_status IS NULL OR order_status NOT IN ('COMPLETED', 'CANCELLED', 'RETURNED', 'PENDING')
GROUP BY order_status"""

ORPHAN_STATUS_UPDATES_SQL = """
SELECT * FROM status_updates u
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.order_id = u.order_id)"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(order_timestamp) > 86400000000) AS late_rows,
  MAX(epoch_us(ingested_at) - epoch_us(order_timestamp)) / 3600000000.0 AS max_lag_hours
FROM transactions WHERE order_timestamp IS NOT NULL GROUP BY 1"""

CATALOG_PRICE_CHECK_SQL = f"""
SELECT t.order_id, t.category, t.product_name, t.unit_price, t.ingested_at,
  CASE WHEN c.product_name IS NULL THEN 'unknown_product'
       WHEN t.category IS NULL OR t.category <> c.category THEN 'category_mismatch'
       WHEN isnan(t.unit_price) OR t.unit_price < c.min_price OR t.unit_price > c.max_price THEN 'price_out_of_range'
  END AS issue
FROM ({CLEAN_TRANSACTIONS_SQL}) t LEFT JOIN catalog c ON t.product_name = c.product_name
WHERE c.product_name IS NULL OR t.category IS NULL OR t.category <> c.category OR isnan(t.unit_price)
  OR t.unit_price < c.min_price OR t.unit_price > c.max_price"""

ANOMALOUS_DAYS_SQL = f"""
WITH d AS (SELECT order_date, revenue, CAST(TRY_CAST(revenue AS DECIMAL(18,2)) * 100 AS DECIMAL(38,0)) AS c
           FROM ({DAILY_REVENUE_SQL}) WHERE order_date IS NOT NULL AND TRY_CAST(revenue AS DECIMAL(18,2)) IS NOT NULL),
s AS (SELECT CAST(COUNT(*) AS DECIMAL(38,0)) AS n, SUM(c) AS t, SUM(c * c) AS q FROM d),
z AS (SELECT d.order_date, d.revenue, CAST(d.c AS DOUBLE) AS x, CAST(s.t AS DOUBLE) / CAST(s.n AS DOUBLE) AS mean,
        sqrt(CAST(s.n * s.q - s.t * s.t AS DOUBLE) / CAST(s.n * s.n AS DOUBLE)) AS sd
      FROM d, s)
SELECT order_date, revenue, (x - mean) / sd AS z_score FROM z WHERE sd > 0 AND abs(x - mean) > 3 * sd"""
