"""Revenue reports over cleaned orders.

Each report is one grouped aggregation, so Spark plans a partial aggregate
before the shuffle and a final one after it: a hot key (a customer or
category holding a third of all rows) is collapsed inside each map task and
never lands in one reducer as raw rows. Distinct counts are computed in two
levels (group by key and customer, then by key), which keeps that property
instead of expanding rows for a distinct aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import exact_sum, mean_to_cents, nan_to_null, summed_count
from orderlake.functions.money import cents_sql, exact_sum_sql, from_cents, mean_to_cents_sql, to_cents
from orderlake.operators.cleaning import CLEAN_TRANSACTIONS_SQL, COMPLETED_ORDERS_SQL, completed_orders
from orderlake.operators.upserts import apply_status, winning_status_updates
from orderlake.schema import COMPLETED, UNKNOWN_CITY


def _net() -> Column:
    return F.col("net_revenue")


def _cents(c: Column) -> Column:
    return to_cents(c)


def _revenue_with_distinct(
    completed: DataFrame, keys: Sequence[str], distinct_col: str, count_col: str | None
) -> DataFrame:
    """Revenue, order count, units, summed-value count and distinct ``distinct_col`` per ``keys``.

    Level one groups by ``keys`` plus ``distinct_col``; level two groups by
    ``keys`` and counts the non-null ``distinct_col`` values. Both levels
    aggregate partially before their shuffle.
    """
    count_expr = F.count(count_col) if count_col else F.count(F.lit(1))
    per_member = completed.groupBy(*keys, distinct_col).agg(
        F.sum(_cents(_net())).alias("_rev"),
        count_expr.alias("_orders"),
        F.sum("quantity").alias("_units"),
        summed_count(_net()).alias("_n"),
    )
    return per_member.groupBy(*keys).agg(
        from_cents(F.sum("_rev")).alias("_revenue"),
        F.sum("_orders").alias("_orders"),
        F.sum("_units").alias("_units"),
        F.sum("_n").alias("_n"),
        F.count(distinct_col).alias("_distinct"),
    )


def category_summary(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Revenue KPIs per category over completed orders, highest revenue first."""
    agg = _revenue_with_distinct(completed_orders(cleaned, completed), ["category"], "customer_id", "order_id")
    return agg.select(
        "category",
        F.col("_revenue").alias("total_net_revenue"),
        F.col("_orders").alias("completed_orders"),
        F.col("_units").alias("total_units_sold"),
        mean_to_cents(F.col("_revenue"), F.col("_n")).alias("avg_order_value"),
        F.col("_distinct").alias("unique_customers"),
    ).orderBy(F.desc_nulls_last("total_net_revenue"), F.asc_nulls_first("category"))


def payment_summary(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Revenue KPIs per payment method over completed orders, highest revenue first."""
    total = exact_sum(_net())
    return (
        completed_orders(cleaned, completed)
        .groupBy("payment_method")
        .agg(
            F.count("order_id").alias("transaction_count"),
            total.alias("total_revenue"),
            mean_to_cents(total, summed_count(_net())).alias("avg_transaction_value"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("payment_method"))
    )


def sorted_report(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """The payment summary numbered in report order (revenue descending, then method).

    The window has no partition key, but it runs over the aggregated table,
    one row per payment method.
    """
    order = Window.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("payment_method"))
    return payment_summary(cleaned, completed).withColumn(
        "report_position", F.row_number().over(order).cast("int")
    )


def product_revenue(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Exact completed revenue per (category, product)."""
    return (
        completed_orders(cleaned, completed)
        .groupBy("category", "product_name")
        .agg(exact_sum(_net()).alias("product_revenue"))
    )


def category_revenue(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Plain double sum of completed revenue per category, NaN skipped, not rounded."""
    return completed_orders(cleaned, completed).groupBy("category").agg(F.sum(nan_to_null(_net())).alias("revenue"))


def top_cities(cleaned: DataFrame, k: int = 5, completed: str = COMPLETED, city_label: str = UNKNOWN_CITY) -> DataFrame:
    """The ``k`` known cities with the highest completed revenue; ties by city name."""
    total = exact_sum(_net())
    return (
        completed_orders(cleaned, completed)
        .where(F.col("city") != F.lit(city_label))
        .groupBy("city")
        .agg(
            F.count("order_id").alias("total_orders"),
            total.alias("city_revenue"),
            mean_to_cents(total, summed_count(_net())).alias("city_avg_order_value"),
        )
        .orderBy(F.desc_nulls_last("city_revenue"), F.asc_nulls_first("city"))
        .limit(k)
    )


def preview_rows(cleaned: DataFrame, n: int = 6) -> DataFrame:
    """First ``n`` rows by order_id, ingested_at, then the other columns in table order (nulls first).

    Works on any table (raw, cleaned, running totals, the lake); keys it
    lacks are skipped. ``orderBy().limit()`` plans as a distributed top-k
    (TakeOrderedAndProject): each task keeps ``n`` rows, never the whole table.
    """
    lead = [c for c in ("order_id", "ingested_at") if c in cleaned.columns]
    rest = [c for c in cleaned.columns if c not in lead]
    return cleaned.orderBy(*[F.asc_nulls_first(c) for c in lead + rest]).limit(n)


def _share(c: str, by: Sequence[str] = ()) -> Column:
    """``c`` divided by its total within ``by`` (over the whole, already aggregated, table when empty)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return F.try_divide(F.col(c).cast("double"), F.sum(c).over(w).cast("double"))


def revenue_by_hour(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Completed orders, revenue and mean order value per UTC hour of day."""
    total = exact_sum(_net())
    return (
        completed_orders(cleaned, completed)
        .groupBy("order_hour")
        .agg(
            F.count("order_id").alias("orders"),
            total.alias("revenue"),
            mean_to_cents(total, summed_count(_net())).alias("avg_order_value"),
        )
        .orderBy(F.asc_nulls_first("order_hour"))
    )


def daily_revenue(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Completed orders, units, exact revenue and distinct customers per UTC day."""
    agg = _revenue_with_distinct(completed_orders(cleaned, completed), ["order_date"], "customer_id", None)
    return agg.select(
        "order_date",
        F.col("_orders").alias("orders"),
        F.col("_units").alias("units"),
        F.col("_revenue").alias("revenue"),
        F.col("_distinct").alias("customers"),
    )


def monthly_category_revenue(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Completed orders and exact revenue per (month, category)."""
    return (
        completed_orders(cleaned, completed)
        .groupBy("order_month", "category")
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum(_net()).alias("revenue"))
    )


def category_month_pivot(cleaned: DataFrame, year: int = 2025, completed: str = COMPLETED) -> DataFrame:
    """One row per category with twelve monthly revenue columns ``m01``..``m12`` and their total.

    Written as conditional sums in one aggregate rather than ``pivot``, which
    would add a second aggregation stage.
    """
    months = [f"{year}-{m:02d}" for m in range(1, 13)]
    rows = completed_orders(cleaned, completed).where(F.col("order_month").isin(months))
    cols = [exact_sum(F.when(F.col("order_month") == F.lit(mm), _net())).alias(f"m{i + 1:02d}") for i, mm in enumerate(months)]
    return rows.groupBy("category").agg(*cols, exact_sum(_net()).alias("total"))


def revenue_rollup(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Revenue per product, per category and in total, told apart by ``level`` 0, 1 and 2."""
    return (
        completed_orders(cleaned, completed)
        .rollup("category", "product_name")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("orders"),
            exact_sum(_net()).alias("revenue"),
        )
        .select(
            "category",
            "product_name",
            F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int").alias("level"),
            "orders",
            "revenue",
        )
    )


def status_breakdown(cleaned: DataFrame) -> DataFrame:
    """Cleaned orders, units and exact gross per (category, raw status), with the share of the category."""
    agg = cleaned.groupBy("category", "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("units"),
        exact_sum(F.col("gross_amount")).alias("gross"),
    )
    return agg.withColumn("share_of_category", _share("orders", ["category"]))


def return_rate_by_product(cleaned: DataFrame) -> DataFrame:
    """Share of settled (completed or returned) orders that were returned, per product."""
    status = F.col("order_status")
    return (
        cleaned.where(status.isin("COMPLETED", "RETURNED"))
        .groupBy("category", "product_name")
        .agg(
            F.count_if(status == "COMPLETED").alias("completed_rows"),
            F.count_if(status == "RETURNED").alias("returned_rows"),
        )
        .withColumn(
            "return_rate",
            F.col("returned_rows").cast("double") / (F.col("completed_rows") + F.col("returned_rows")).cast("double"),
        )
    )


def payment_cancellation_rate(cleaned: DataFrame) -> DataFrame:
    """Share of cleaned orders cancelled, per payment method."""
    return (
        cleaned.groupBy("payment_method")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("order_status") == "CANCELLED").alias("cancelled"),
        )
        .withColumn("cancellation_rate", F.col("cancelled").cast("double") / F.col("orders").cast("double"))
    )


def discount_band_summary(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Completed orders and exact gross, discount and net per discount level."""
    return (
        completed_orders(cleaned, completed)
        .groupBy("discount_percent")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            exact_sum(F.col("gross_amount")).alias("gross"),
            exact_sum(F.col("discount_amount")).alias("discount_total"),
            exact_sum(_net()).alias("revenue"),
        )
    )


def city_category_revenue(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Completed orders and exact revenue per (city, category), placeholder city included."""
    return (
        completed_orders(cleaned, completed)
        .groupBy("city", "category")
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum(_net()).alias("revenue"))
    )


def category_share(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Each category's exact revenue and its share of the exact total."""
    per_cat = completed_orders(cleaned, completed).groupBy("category").agg(F.sum(_cents(_net())).alias("_rev"))
    total = F.sum("_rev").over(Window.partitionBy())
    return per_cat.select(
        "category",
        from_cents(F.col("_rev")).alias("revenue"),
        F.try_divide(from_cents(F.col("_rev")), from_cents(total)).alias("share"),
    )


def order_size_histogram(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Orders and completed orders per quantity, with each quantity's share of cleaned orders."""
    agg = cleaned.groupBy("quantity").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == F.lit(completed)).alias("completed"),
    )
    return agg.withColumn("share", _share("orders")).orderBy("quantity")


# Reference SQL (DuckDB, over a view named ``transactions``) stating the same rows.
_C = COMPLETED_ORDERS_SQL
_N = "net_revenue"

CATEGORY_SUMMARY_SQL = f"""
SELECT category, {exact_sum_sql(_N)} AS total_net_revenue, COUNT(order_id) AS completed_orders,
  CAST(SUM(quantity) AS BIGINT) AS total_units_sold, {mean_to_cents_sql(_N)} AS avg_order_value,
  COUNT(DISTINCT customer_id) AS unique_customers
FROM ({_C}) GROUP BY category"""

PAYMENT_SUMMARY_SQL = f"""
SELECT payment_method, COUNT(order_id) AS transaction_count, {exact_sum_sql(_N)} AS total_revenue,
  {mean_to_cents_sql(_N)} AS avg_transaction_value
FROM ({_C}) GROUP BY payment_method"""

SORTED_REPORT_SQL = f"""
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, payment_method ASC NULLS FIRST) AS INTEGER)
  AS report_position
FROM ({PAYMENT_SUMMARY_SQL})"""

PRODUCT_REVENUE_SQL = f"SELECT category, product_name, {exact_sum_sql(_N)} AS product_revenue FROM ({_C}) GROUP BY ALL"

TOP_CITIES_SQL = f"""
SELECT city, COUNT(order_id) AS total_orders, {exact_sum_sql(_N)} AS city_revenue,
  {mean_to_cents_sql(_N)} AS city_avg_order_value
FROM ({_C}) WHERE city <> 'Unknown City' GROUP BY city
ORDER BY city_revenue DESC NULLS LAST, city ASC LIMIT 5"""

PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({CLEAN_TRANSACTIONS_SQL})
ORDER BY order_id NULLS FIRST, ingested_at NULLS FIRST, customer_id NULLS FIRST, customer_name NULLS FIRST,
  city NULLS FIRST, category NULLS FIRST, product_name NULLS FIRST, unit_price NULLS FIRST, quantity NULLS FIRST,
  discount_percent NULLS FIRST, payment_method NULLS FIRST, order_status NULLS FIRST, order_timestamp NULLS FIRST,
  gross_amount NULLS FIRST, discount_amount NULLS FIRST, net_revenue NULLS FIRST, is_successful_sale NULLS FIRST,
  order_date NULLS FIRST, order_month NULLS FIRST, order_hour NULLS FIRST
LIMIT 6"""

REVENUE_BY_HOUR_SQL = f"""
SELECT order_hour, COUNT(order_id) AS orders, {exact_sum_sql(_N)} AS revenue, {mean_to_cents_sql(_N)} AS avg_order_value
FROM ({_C}) GROUP BY order_hour"""

DAILY_REVENUE_SQL = f"""
SELECT order_date, COUNT(*) AS orders, CAST(SUM(quantity) AS BIGINT) AS units, {exact_sum_sql(_N)} AS revenue,
  COUNT(DISTINCT customer_id) AS customers
FROM ({_C}) GROUP BY order_date"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
SELECT order_month, category, COUNT(*) AS orders, {exact_sum_sql(_N)} AS revenue FROM ({_C}) GROUP BY ALL"""

CATEGORY_MONTH_PIVOT_SQL = (
    "SELECT category, "
    + ", ".join(
        f"CAST(SUM({cents_sql(_N)}) FILTER (WHERE order_month = '2025-{m:02d}') AS DOUBLE) AS m{m:02d}" for m in range(1, 13)
    )
    + f", {exact_sum_sql(_N)} AS total FROM ({_C}) WHERE order_month BETWEEN '2025-01' AND '2025-12' GROUP BY category"
)

REVENUE_ROLLUP_SQL = f"""
SELECT category, product_name,
  CAST(CASE GROUPING(category, product_name) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level, COUNT(*) AS orders,
  {exact_sum_sql(_N)} AS revenue
FROM ({_C}) GROUP BY ROLLUP (category, product_name)"""

STATUS_BREAKDOWN_SQL = f"""
SELECT category, order_status, COUNT(*) AS orders, CAST(SUM(quantity) AS BIGINT) AS units,
  {exact_sum_sql('gross_amount')} AS gross,
  CAST(COUNT(*) AS DOUBLE) / CAST(SUM(COUNT(*)) OVER (PARTITION BY category) AS DOUBLE) AS share_of_category
FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY category, order_status"""

RETURN_RATE_BY_PRODUCT_SQL = f"""
SELECT category, product_name, COUNT(*) FILTER (WHERE order_status = 'COMPLETED') AS completed_rows,
  COUNT(*) FILTER (WHERE order_status = 'RETURNED') AS returned_rows,
  CAST(COUNT(*) FILTER (WHERE order_status = 'RETURNED') AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS return_rate
FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE order_status IN ('COMPLETED', 'RETURNED') GROUP BY ALL"""

PAYMENT_CANCELLATION_RATE_SQL = f"""
SELECT payment_method, COUNT(*) AS orders, COUNT(*) FILTER (WHERE order_status = 'CANCELLED') AS cancelled,
  CAST(COUNT(*) FILTER (WHERE order_status = 'CANCELLED') AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS cancellation_rate
FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY payment_method"""

DISCOUNT_BAND_SUMMARY_SQL = f"""
SELECT discount_percent, COUNT(*) AS orders, {exact_sum_sql('gross_amount')} AS gross,
  {exact_sum_sql('discount_amount')} AS discount_total, {exact_sum_sql(_N)} AS revenue
FROM ({_C}) GROUP BY discount_percent"""

CITY_CATEGORY_REVENUE_SQL = f"""
SELECT city, category, COUNT(*) AS orders, {exact_sum_sql(_N)} AS revenue FROM ({_C}) GROUP BY ALL"""

CATEGORY_SHARE_SQL = f"""
SELECT category, CAST(r AS DOUBLE) AS revenue,
  CAST(r AS DOUBLE) / NULLIF(CAST(SUM(r) OVER () AS DOUBLE), 0) AS share
FROM (SELECT category, SUM({cents_sql(_N)}) AS r FROM ({_C}) GROUP BY category)"""

ORDER_SIZE_HISTOGRAM_SQL = f"""
SELECT quantity, COUNT(*) AS orders, COUNT(*) FILTER (WHERE order_status = 'COMPLETED') AS completed,
  CAST(COUNT(*) AS DOUBLE) / CAST(SUM(COUNT(*)) OVER () AS DOUBLE) AS share
FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY quantity"""


def revenue_by_weekday_hour(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Completed orders and exact revenue per (UTC weekday, hour): the staffing and promotion heat map.

    Weekday is 1 (Sunday) to 7 (Saturday), from the UTC order date.
    """
    return (
        completed_orders(cleaned, completed)
        .where(F.col("order_date").isNotNull())
        .groupBy(F.dayofweek("order_date").alias("weekday"), "order_hour")
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum(_net()).alias("revenue"))
    )


def repeat_customer_rate(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Per category: customers with completed orders, those with two or more, and their share.

    A re-sent copy of an order counts once. Rows are reduced to distinct orders first, then to
    customers, then to categories.
    """
    per_customer = (
        completed_orders(cleaned, completed)
        .where(F.col("customer_id").isNotNull())
        .select("category", "customer_id", "order_id")
        .distinct()
        .groupBy("category", "customer_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    return (
        per_customer.groupBy("category")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_orders") >= 2).alias("repeat_customers"))
        .withColumn("repeat_rate", F.col("repeat_customers").cast("double") / F.col("customers").cast("double"))
    )


def revenue_restatement(cleaned: DataFrame, updates: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Per category and month: revenue as reported, and as it stands after late status changes.

    Also counts the rows that stopped and that started being completed sales.
    One join with the winning update per order, then one aggregation.
    """
    reported = cleaned.withColumns({"_reported": F.col("net_revenue"), "_was": F.col("order_status").eqNullSafe(completed)})
    now = F.col("order_status").eqNullSafe(completed)
    return (
        apply_status(reported, winning_status_updates(updates), completed)
        .groupBy("category", "order_month")
        .agg(
            exact_sum(F.col("_reported")).alias("reported_revenue"),
            exact_sum(F.col("net_revenue")).alias("restated_revenue"),
            F.count_if(F.col("_was") & ~now).alias("lost_sales"),
            F.count_if(~F.col("_was") & now).alias("gained_sales"),
        )
    )


REVENUE_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(dayofweek(order_date) + 1 AS INTEGER) AS weekday, order_hour, COUNT(*) AS orders,
  {exact_sum_sql(_N)} AS revenue
FROM ({_C}) WHERE order_date IS NOT NULL GROUP BY 1, 2"""

REPEAT_CUSTOMER_RATE_SQL = f"""
SELECT category, COUNT(*) AS customers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_customers,
  CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS repeat_rate
FROM (SELECT category, customer_id, COUNT(DISTINCT order_id) AS n FROM ({_C}) WHERE customer_id IS NOT NULL GROUP BY ALL)
GROUP BY category"""
