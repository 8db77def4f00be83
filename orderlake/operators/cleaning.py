"""Validation, imputation and the derived money and calendar columns.

``clean_transactions`` is the table every report reads. All steps are narrow
projections and one filter, so Spark fuses them into a single whole-stage
codegen span next to the scan: cleaning never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import fill_label, r2, utc_date, utc_hour, utc_month
from orderlake.functions.money import r2_sql
from orderlake.operators.spread import ROWS_PER_TASK, equal_rows_together
from orderlake.schema import COMPLETED, UNKNOWN_CITY, UNKNOWN_CUSTOMER


def is_valid() -> Column:
    """A row is valid with an order id, a positive quantity and a positive price.

    Null comparisons are null and drop the row; NaN is greater than every
    number in Spark, so a NaN price passes.
    """
    return F.col("order_id").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def valid_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that pass validation, unchanged; repeats and odd values pass."""
    return raw.where(is_valid())


def fill_missing_text(
    df: DataFrame, customer_label: str = UNKNOWN_CUSTOMER, city_label: str = UNKNOWN_CITY
) -> DataFrame:
    """Null or empty customer names and cities become placeholder labels."""
    return df.withColumns(
        {
            "customer_name": fill_label(F.col("customer_name"), customer_label),
            "city": fill_label(F.col("city"), city_label),
        }
    )


def with_gross_amount(df: DataFrame) -> DataFrame:
    """``gross_amount``: price times quantity, rounded to cents."""
    return df.withColumn("gross_amount", r2(F.col("unit_price") * F.col("quantity")))


def with_discount_amount(df: DataFrame) -> DataFrame:
    """``discount_amount``: the rounded gross times the discount fraction, rounded; null discount stays null."""
    return df.withColumn("discount_amount", r2(F.col("gross_amount") * F.col("discount_percent")))


def net_revenue_expr(status: Column, completed: str = COMPLETED) -> Column:
    """Rounded gross minus rounded discount for a completed order, else 0.0 (null status included)."""
    return F.when(status == F.lit(completed), r2(F.col("gross_amount") - F.col("discount_amount"))).otherwise(
        F.lit(0.0)
    )


def sale_flag_expr(status: Column, completed: str = COMPLETED) -> Column:
    """True for exactly the completed status, null for a null status."""
    return status == F.lit(completed)


def with_net_revenue(df: DataFrame, completed: str = COMPLETED) -> DataFrame:
    return df.withColumn("net_revenue", net_revenue_expr(F.col("order_status"), completed))


def with_sale_flag(df: DataFrame, completed: str = COMPLETED) -> DataFrame:
    return df.withColumn("is_successful_sale", sale_flag_expr(F.col("order_status"), completed))


def with_date_parts(df: DataFrame) -> DataFrame:
    """``order_date``, ``order_month`` (yyyy-MM) and ``order_hour`` of the order time in UTC."""
    ts = F.col("order_timestamp")
    return df.withColumns({"order_date": utc_date(ts), "order_month": utc_month(ts), "order_hour": utc_hour(ts)})


def clean_transactions(
    raw: DataFrame,
    completed: str = COMPLETED,
    customer_label: str = UNKNOWN_CUSTOMER,
    city_label: str = UNKNOWN_CITY,
) -> DataFrame:
    """Valid rows with filled text and the seven derived columns appended.

    Built as one filter and one projection (the same rules as the step
    functions above), so the plan is analyzed twice rather than once per step.
    """
    status = F.col("order_status")
    gross = r2(F.col("unit_price") * F.col("quantity"))
    discount = r2(gross * F.col("discount_percent"))
    net = F.when(status == F.lit(completed), r2(gross - discount)).otherwise(F.lit(0.0))
    ts = F.col("order_timestamp")
    filled = {
        "customer_name": fill_label(F.col("customer_name"), customer_label),
        "city": fill_label(F.col("city"), city_label),
    }
    derived = [
        gross.alias("gross_amount"),
        discount.alias("discount_amount"),
        net.alias("net_revenue"),
        sale_flag_expr(status, completed).alias("is_successful_sale"),
        utc_date(ts).alias("order_date"),
        utc_month(ts).alias("order_month"),
        utc_hour(ts).alias("order_hour"),
    ]
    return valid_rows(raw).select(*[filled[c].alias(c) if c in filled else F.col(c) for c in raw.columns], *derived)


def gross_amount(raw: DataFrame) -> DataFrame:
    return valid_rows(raw).transform(with_gross_amount).select("order_id", "unit_price", "quantity", "gross_amount")


def discount_amount(raw: DataFrame) -> DataFrame:
    return (
        valid_rows(raw)
        .transform(with_gross_amount)
        .transform(with_discount_amount)
        .select("order_id", "gross_amount", "discount_percent", "discount_amount")
    )


def net_revenue(raw: DataFrame) -> DataFrame:
    return (
        valid_rows(raw)
        .transform(with_gross_amount)
        .transform(with_discount_amount)
        .transform(with_net_revenue)
        .select("order_id", "order_status", "gross_amount", "discount_amount", "net_revenue")
    )


def sale_flag(raw: DataFrame) -> DataFrame:
    return valid_rows(raw).transform(with_sale_flag).select("order_id", "order_status", "is_successful_sale")


def date_parts(raw: DataFrame) -> DataFrame:
    return (
        valid_rows(raw)
        .transform(with_date_parts)
        .select("order_id", "order_timestamp", "order_date", "order_month", "order_hour")
    )


def completed_orders(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Cleaned rows whose status is exactly the completed status: the input of every revenue report."""
    return cleaned.where(F.col("order_status") == F.lit(completed))


def exclude_placeholders(
    cleaned: DataFrame, customer_label: str = UNKNOWN_CUSTOMER, city_label: str = UNKNOWN_CITY
) -> DataFrame:
    """Drop rows whose name or city is exactly a placeholder label."""
    return cleaned.where((F.col("customer_name") != F.lit(customer_label)) & (F.col("city") != F.lit(city_label)))


FINANCIAL_COLUMNS = [
    "order_id",
    "customer_name",
    "order_status",
    "unit_price",
    "quantity",
    "gross_amount",
    "net_revenue",
    "is_successful_sale",
]


def financial_columns(cleaned: DataFrame) -> DataFrame:
    """The finance view: identifiers, status, price, quantity and money columns."""
    return cleaned.select(*FINANCIAL_COLUMNS)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: raw rows, valid rows and dropped rows, from a single scan."""
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.coalesce(is_valid(), F.lit(False))).alias("valid_rows"),
    ).withColumn("dropped_rows", F.col("raw_rows") - F.col("valid_rows"))


def dedupe_transactions(raw: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row per distinct raw row over all columns; null equals null and NaN equals NaN.

    Each task compares about ``rows_per_task`` rows, however large the table is.
    """
    return equal_rows_together(raw, rows_per_task).distinct()


# Reference SQL (DuckDB, over a view named ``transactions``) stating the same rows.


VALID_ROWS_SQL = "SELECT * FROM transactions WHERE order_id IS NOT NULL AND quantity > 0 AND unit_price > 0"

FILL_MISSING_TEXT_SQL = """
SELECT order_id, customer_id,
  CASE WHEN customer_name IS NULL OR customer_name = '' THEN 'Unknown Customer' ELSE customer_name END AS customer_name,
  CASE WHEN city IS NULL OR city = '' THEN 'Unknown City' ELSE city END AS city,
  category, product_name, unit_price, quantity, discount_percent, payment_method, order_status,
  order_timestamp, ingested_at
FROM transactions"""

_GROSS_SQL = f"SELECT *, {r2_sql('unit_price * quantity')} AS gross_amount FROM ({VALID_ROWS_SQL})"
_DISCOUNT_SQL = f"SELECT *, {r2_sql('gross_amount * discount_percent')} AS discount_amount FROM ({_GROSS_SQL})"

CLEAN_TRANSACTIONS_SQL = f"""
SELECT order_id, customer_id,
  CASE WHEN customer_name IS NULL OR customer_name = '' THEN 'Unknown Customer' ELSE customer_name END AS customer_name,
  CASE WHEN city IS NULL OR city = '' THEN 'Unknown City' ELSE city END AS city,
  category, product_name, unit_price, quantity, discount_percent, payment_method, order_status,
  order_timestamp, ingested_at, gross_amount, discount_amount,
  CASE WHEN order_status = 'COMPLETED' THEN {r2_sql('gross_amount - discount_amount')} ELSE 0.0 END AS net_revenue,
  order_status = 'COMPLETED' AS is_successful_sale,
  CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date,
  strftime(timezone('UTC', order_timestamp), '%Y-%m') AS order_month,
  CAST(hour(timezone('UTC', order_timestamp)) AS INTEGER) AS order_hour
FROM ({_DISCOUNT_SQL})"""

GROSS_AMOUNT_SQL = f"SELECT order_id, unit_price, quantity, gross_amount FROM ({_GROSS_SQL})"
DISCOUNT_AMOUNT_SQL = f"SELECT order_id, gross_amount, discount_percent, discount_amount FROM ({_DISCOUNT_SQL})"
NET_REVENUE_SQL = (
    f"SELECT order_id, order_status, gross_amount, discount_amount, net_revenue FROM ({CLEAN_TRANSACTIONS_SQL})"
)
SALE_FLAG_SQL = f"SELECT order_id, order_status, is_successful_sale FROM ({CLEAN_TRANSACTIONS_SQL})"
DATE_PARTS_SQL = f"SELECT order_id, order_timestamp, order_date, order_month, order_hour FROM ({CLEAN_TRANSACTIONS_SQL})"
COMPLETED_ORDERS_SQL = f"SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE order_status = 'COMPLETED'"
EXCLUDE_PLACEHOLDERS_SQL = (
    f"SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE customer_name <> 'Unknown Customer' AND city <> 'Unknown City'"
)
FINANCIAL_COLUMNS_SQL = (
    "SELECT order_id, customer_name, order_status, unit_price, quantity, gross_amount, net_revenue, "
    f"is_successful_sale FROM ({CLEAN_TRANSACTIONS_SQL})"
)
CLEANING_AUDIT_SQL = """
SELECT COUNT(*) AS raw_rows,
  COUNT(*) FILTER (WHERE order_id IS NOT NULL AND quantity > 0 AND unit_price > 0) AS valid_rows,
  COUNT(*) - COUNT(*) FILTER (WHERE order_id IS NOT NULL AND quantity > 0 AND unit_price > 0) AS dropped_rows
FROM transactions"""
DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM transactions"
