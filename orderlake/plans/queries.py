"""Named jobs over a data folder holding ``transactions``, ``status_updates``,
``catalog`` and ``csv_lines`` as Parquet.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame (jobs
that write a lake run their writes first and return the lake as read back).
They are the unit a scheduler runs and the unit the tests compare.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import utc_date
from orderlake.functions.money import exact_sum
from orderlake.operators import approx, baskets, cleaning, customers, quality, reports, sessions, status_history
from orderlake.plans import  customer_counts, sql_views
from orderlake.schema import CLEANED_SCHEMA, LAKE_SCHEMA, RAW_SCHEMA
from orderlake.session import work_area
from orderlake.sources import csv_batches as cb
from orderlake.sources import lake as lk
from orderlake.sources.tables import read_catalog, read_csv_lines, read_events, read_status_updates, read_transactions


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, f"{data_dir}/transactions.parquet")


def status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_status_updates(spark, f"{data_dir}/status_updates.parquet")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog(spark, f"{data_dir}/catalog.parquet")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(transactions(spark, data_dir))


# Cleaning steps -------------------------------------------------------------


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_rows(transactions(spark, data_dir))


def fill_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_missing_text(transactions(spark, data_dir))


def gross_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.gross_amount(transactions(spark, data_dir))


def discount_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.discount_amount(transactions(spark, data_dir))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.net_revenue(transactions(spark, data_dir))


def sale_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.sale_flag(transactions(spark, data_dir))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.date_parts(transactions(spark, data_dir))


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.completed_orders(clean_transactions(spark, data_dir))


def exclude_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.exclude_placeholders(clean_transactions(spark, data_dir))


def financial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.financial_columns(clean_transactions(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(transactions(spark, data_dir))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_transactions(transactions(spark, data_dir))


# Reports -------------------------------------------------------------------


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_summary(clean_transactions(spark, data_dir))


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_summary(clean_transactions(spark, data_dir))


def sorted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sorted_report(clean_transactions(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_revenue(clean_transactions(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_revenue(clean_transactions(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_cities(clean_transactions(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview_rows(clean_transactions(spark, data_dir))


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_hour(clean_transactions(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_revenue(clean_transactions(spark, data_dir))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_category_revenue(clean_transactions(spark, data_dir))


def category_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_month_pivot(clean_transactions(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_rollup(clean_transactions(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_breakdown(clean_transactions(spark, data_dir))


def return_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.return_rate_by_product(clean_transactions(spark, data_dir))


def payment_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_cancellation_rate(clean_transactions(spark, data_dir))


def discount_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_band_summary(clean_transactions(spark, data_dir))


def city_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_category_revenue(clean_transactions(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_share(clean_transactions(spark, data_dir))


def order_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_size_histogram(clean_transactions(spark, data_dir))


# Windows and customers -------------------------------------------------------


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_summary(clean_transactions(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers(clean_transactions(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_cohorts(clean_transactions(spark, data_dir))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.new_vs_returning_revenue(clean_transactions(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_rfm_scores(clean_transactions(spark, data_dir))


# Data quality --------------------------------------------------------------


def column_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_quality_report(transactions(spark, data_dir))


def duplicate_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_order_report(transactions(spark, data_dir))


def customer_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_name_conflicts(transactions(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_outliers(transactions(spark, data_dir))


def status_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_variant_report(transactions(spark, data_dir))


def orphan_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_status_updates(status_updates(spark, data_dir), transactions(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_report(transactions(spark, data_dir))


def anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.anomalous_days(reports.daily_revenue(clean_transactions(spark, data_dir)))


def catalog_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_price_check(clean_transactions(spark, data_dir), catalog(spark, data_dir))


# Approximate aggregates and sampling ------------------------------------------


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_unique_customers(clean_transactions(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(clean_transactions(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(clean_transactions(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.stratified_sample(clean_transactions(spark, data_dir))


# SQL over a named view -------------------------------------------------------


def sql_view_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_views.top_cities_sql(spark, clean_transactions(spark, data_dir))


# Lake jobs -------------------------------------------------------------------


def _fresh_lake(spark: SparkSession, data_dir: str) -> str:
    path = work_area(spark, "lake") + "/lake"
    lk.write_lake(clean_transactions(spark, data_dir), path)
    return path


def lake_category_scan(spark: SparkSession, data_dir: str, categories=("Apparel", "Health/Beauty")) -> DataFrame:
    return lk.read_lake(spark, _fresh_lake(spark, data_dir), categories=list(categories))


def lake_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.lake_partitions(lk.read_lake(spark, _fresh_lake(spark, data_dir)))


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.partition_row_counts(lk.read_lake(spark, _fresh_lake(spark, data_dir)))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.dataset_profile(lk.read_lake(spark, _fresh_lake(spark, data_dir)))


def lake_preview_export(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = lk.read_lake(spark, _fresh_lake(spark, data_dir))
    out = work_area(spark, "preview") + "/preview.csv"
    lk.export_preview(lake, out)
    return lk.read_csv(spark, out, LAKE_SCHEMA)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_area(spark, "csv_export") + "/orders_csv"
    lk.write_csv(transactions(spark, data_dir), out)
    return lk.read_csv(spark, out, RAW_SCHEMA)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late status changes alter the revenue already reported, per category and month."""
    return reports.revenue_restatement(clean_transactions(spark, data_dir), status_updates(spark, data_dir))


# Whole jobs and CSV batches -----------------------------------------------------


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_csv_lines(spark, f"{data_dir}/csv_lines.parquet")


def csv_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the batch lines and writes the typed rows as a raw table, returned as read back."""
    out = work_area(spark, "csv_ingest") + "/raw"
    cb.parse_lines(csv_lines(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifies the batch lines once, writes bad lines with reasons to the quarantine table and
    clean lines to the raw table, and returns the quarantine table."""
    area = work_area(spark, "quarantine")
    classified = f"{area}/classified"
    cb.classify_lines(csv_lines(spark, data_dir)).write.mode("overwrite").parquet(classified)
    staged = spark.read.parquet(classified)
    cb.quarantine(staged).write.mode("overwrite").parquet(f"{area}/quarantine")
    cb.clean_lines(staged).write.mode("overwrite").parquet(f"{area}/raw")
    return spark.read.parquet(f"{area}/quarantine")


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return cb.header_check(csv_lines(spark, data_dir))


# Models ------------------------------------------------------------------------


# Further reports ---------------------------------------------------------------


def revenue_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_weekday_hour(clean_transactions(spark, data_dir))


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_customer_rate(clean_transactions(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_bought_together(clean_transactions(spark, data_dir))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.purchase_sequences(clean_transactions(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_history.order_status_history(transactions(spark, data_dir), status_updates(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_lifetime_value(clean_transactions(spark, data_dir))


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user to the shop, and which of them led to a purchase."""
    return sessions.event_sessions(read_events(spark, f"{data_dir}/events.parquet"))


def customers_in_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of the months, quarters and year of 2025, from daily summaries built in two loads: all but the last day of arrivals, then that day."""
    orders, root = transactions(spark, data_dir), work_area(spark, "customer-counts")
    latest = orders.agg(F.max("ingested_at")).first()[0]
    if latest is not None:
        customer_counts.load_summaries(spark, orders, root, latest - dt.timedelta(days=1))
    customer_counts.load_summaries(spark, orders, root)
    summaries = customer_counts.summary_lake(spark, root).rows()
    return customer_counts.customers_in_periods(summaries, customer_counts.calendar_periods(2025))
