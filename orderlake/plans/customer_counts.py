"""Distinct customers of any date range, answered from small stored summaries of each day.

Distinct counts can't be added up: a customer who buys on two days is still one
customer. The summaries therefore hold, per order date and category, the number
of completed orders and a sketch of their customers. Sketches merge without
counting anybody twice and take at most some 16 kB, however many orders a day has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from orderlake.operators.cleaning import COMPLETED_ORDERS_SQL, clean_transactions, completed_orders
from orderlake.plans.current_orders import rows_since
from orderlake.sources.versions import Version, VersionedLake

#: A sketch has two to this power slots, for a standard error of 0.8 %.
SKETCH_BITS = 14
SUMMARIES = StructType(
    [StructField("category", StringType()), StructField("orders", LongType()), StructField("customers", BinaryType()), StructField("order_day", StringType())]
)
Period = tuple[dt.date, dt.date]


def summary_lake(spark: SparkSession, root: str) -> VersionedLake:
    """The summaries that ``load_summaries`` keeps under ``root``, in one folder for each day."""
    return VersionedLake(spark, root, SUMMARIES, ("order_day",))


def load_summaries(spark: SparkSession, orders: DataFrame, root: str, until: dt.datetime | None = None) -> Version:
    """Add the raw ``orders`` that arrived since the last load, up to ``until``, to the summaries under ``root``.

    Only days that gain completed orders are written again. A load becomes
    visible as a whole together with its progress, so one that failed is simply
    repeated and no order counts twice. Orders without a customer id or an
    order time are passed over.
    """
    lake = summary_lake(spark, root)
    last = lake.version()
    orders, loaded_until = rows_since(orders, "ingested_at", last.marks.get("orders_until"), until)
    if loaded_until == last.marks.get("orders_until", ""):
        return last
    rows = completed_orders(clean_transactions(orders)).where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    rows = rows.withColumn("order_day", F.col("order_date").cast("string"))
    days = {(r["order_day"],) for r in rows.select("order_day").distinct().collect()}
    # Sketches pass over empty texts, so every id gets a leading character.
    customers = F.hll_sketch_agg(F.concat(F.lit("="), "customer_id"), SKETCH_BITS)
    gained = rows.groupBy("order_day", "category").agg(F.count("*").alias("orders"), customers.alias("customers"))
    stored = lake.rows(replace(last, parts=frozenset(p for p in last.parts if p[1] in days)))
    merged = stored.unionByName(gained).groupBy("order_day", "category")
    version = lake.write(merged.agg(F.sum("orders").alias("orders"), F.hll_union_agg("customers").alias("customers")), days)
    return lake.commit(version, orders_until=loaded_until)


def customers_in_periods(summaries: DataFrame, periods: Iterable[Period]) -> DataFrame:
    """Completed orders, exactly, and distinct customers, estimated, per period and category.

    A period is its first and last day. Periods may overlap, and one that is
    listed twice is answered once. Only the folders of days between the
    earliest and the latest one are read.
    """
    asked = sorted(set(periods))
    table = summaries.sparkSession.createDataFrame(asked, "period_start date, period_end date")
    if asked:
        summaries = summaries.where(F.col("order_day").between(str(asked[0][0]), str(max(end for _, end in asked))))
    day = F.col("order_day").cast("date")
    return (
        summaries.join(F.broadcast(table), day.between(F.col("period_start"), F.col("period_end")))
        .groupBy("period_start", "period_end", "category")
        .agg(F.sum("orders").alias("orders"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"))
    )


def calendar_periods(year: int) -> list[Period]:
    """The twelve months, the four quarters and the whole of ``year``."""
    spans = [(m, 1) for m in range(1, 13)] + [(m, 3) for m in (1, 4, 7, 10)] + [(1, 12)]
    following = [dt.date(year, m, 1) for m in range(2, 13)] + [dt.date(year + 1, 1, 1)]
    return [(dt.date(year, first, 1), following[first + months - 2] - dt.timedelta(days=1)) for first, months in spans]


# Reference SQL (DuckDB, over a view named ``transactions``): exact counts for the months, quarters and year of 2025.
CUSTOMERS_IN_PERIODS_SQL = f"""
WITH p AS (SELECT CAST(s AS DATE) AS period_start, CAST(s + to_months(n) - INTERVAL 1 DAY AS DATE) AS period_end
           FROM (SELECT UNNEST([1, 3, 12]) AS n), (SELECT UNNEST(range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS s)
           WHERE (month(s) - 1) % n = 0)
SELECT period_start, period_end, category, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers
FROM ({COMPLETED_ORDERS_SQL}) JOIN p ON order_date BETWEEN period_start AND period_end
WHERE customer_id IS NOT NULL
GROUP BY ALL"""
