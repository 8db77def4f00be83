"""Schemas, column orders and the fixed labels of the order data model."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Status that counts as a sale, and the labels that replace missing text.
COMPLETED = "COMPLETED"
KNOWN_STATUSES = ("COMPLETED", "CANCELLED", "RETURNED", "PENDING")
UNKNOWN_CUSTOMER = "Unknown Customer"
UNKNOWN_CITY = "Unknown City"

# The twelve columns of a raw order record, in file order.
RAW_CSV_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("city", StringType()),
        StructField("category", StringType()),
        StructField("product_name", StringType()),
        StructField("unit_price", DoubleType()),
        StructField("quantity", IntegerType()),
        StructField("discount_percent", DoubleType()),
        StructField("payment_method", StringType()),
        StructField("order_status", StringType()),
        StructField("order_timestamp", TimestampType()),
    ]
)
RAW_CSV_COLUMNS = [f.name for f in RAW_CSV_SCHEMA.fields]

# The order feed: the twelve raw columns plus the arrival time.
RAW_SCHEMA = StructType(RAW_CSV_SCHEMA.fields + [StructField("ingested_at", TimestampType())])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Columns that cleaning derives, in the order it appends them.
DERIVED_FIELDS = [
    StructField("gross_amount", DoubleType()),
    StructField("discount_amount", DoubleType()),
    StructField("net_revenue", DoubleType()),
    StructField("is_successful_sale", BooleanType()),
    StructField("order_date", DateType()),
    StructField("order_month", StringType()),
    StructField("order_hour", IntegerType()),
]


def cleaned_schema(with_arrival: bool = True) -> StructType:
    """Schema of cleaned rows: raw columns (optionally without ingested_at) then derived ones."""
    base = RAW_SCHEMA.fields if with_arrival else RAW_CSV_SCHEMA.fields
    return StructType(list(base) + DERIVED_FIELDS)


CLEANED_SCHEMA = cleaned_schema(True)
CLEANED_COLUMNS = [f.name for f in CLEANED_SCHEMA.fields]


def lake_schema(partition_column: str = "category", with_arrival: bool = True) -> StructType:
    """Schema of the lake as read back: cleaned columns with the partition column last."""
    fields = [f for f in cleaned_schema(with_arrival).fields if f.name != partition_column]
    part = [f for f in cleaned_schema(with_arrival).fields if f.name == partition_column]
    return StructType(fields + part)


LAKE_SCHEMA = lake_schema()
LAKE_COLUMNS = [f.name for f in LAKE_SCHEMA.fields]

STATUS_UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("order_id", StringType()),
        StructField("new_status", StringType()),
        StructField("updated_at", TimestampType()),
        StructField("reason", StringType()),
    ]
)

CATALOG_SCHEMA = StructType(
    [
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("list_price", DoubleType()),
        StructField("min_price", DoubleType()),
        StructField("max_price", DoubleType()),
        StructField("launched_on", DateType()),
        StructField("active", BooleanType()),
    ]
)

CSV_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
        StructField("props", StringType()),
    ]
)
