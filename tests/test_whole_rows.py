"""Whole rows are compared in tasks of limited size."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.operators.approx import stratified_sample
from orderlake.operators.cleaning import clean_transactions, dedupe_transactions
from orderlake.operators.quality import column_quality_report
from orderlake.plans.queries import transactions


@pytest.fixture(scope="module")
def raw(spark, sf001):
    rows = transactions(spark, sf001).limit(2000)
    return rows.unionByName(rows.limit(500)).withColumn("discount_percent", F.when(F.col("quantity") > 1, F.col("discount_percent"))).cache()


def largest_task(rows):
    return max(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())


def test_repeated_rows_are_found_in_small_tasks(raw):
    found = dedupe_transactions(raw, rows_per_task=100)
    assert Counter(map(str, found.collect())) == Counter(set(map(str, raw.collect())))
    assert largest_task(found) < 300


def test_sample_is_drawn_in_small_tasks(raw):
    cleaned = clean_transactions(raw)
    found = stratified_sample(cleaned, fraction=1.0, rows_per_task=100)
    assert Counter(map(str, found.collect())) == Counter(map(str, cleaned.collect()))
    assert largest_task(found) < 300
    assert Counter(map(str, stratified_sample(cleaned, rows_per_task=100).collect())) == Counter(map(str, stratified_sample(cleaned).collect()))


def test_column_values_are_counted_in_small_tasks(raw):
    found = column_quality_report(raw, rows_per_task=100)
    assert sorted(map(str, found.collect())) == sorted(map(str, column_quality_report(raw).collect()))
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
