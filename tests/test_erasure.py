"""Erasure of customers from a lake, also when a run is cut short."""

import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake.plans import erasure
from orderlake.plans.queries import clean_transactions
from orderlake.sources import lake as lk

IDS = ["CUST-4242", "CUST-absent", " CUST-4242", None]


@pytest.fixture
def lake(spark, data_root):
    path = tempfile.mkdtemp(dir="/tmp") + "/lake"
    rows = clean_transactions(spark, f"{data_root}/sf0.001")
    lk.write_lake(rows.where("category IS NULL OR category <> 'Apparel' OR customer_id <> 'CUST-4242'"), path)
    return path


def content(spark, path):
    return Counter(map(str, lk.read_lake(spark, path).collect()))


def expected(spark, path):
    listed = F.coalesce(F.col("customer_id") == "CUST-4242", F.lit(False))
    rows = lk.read_lake(spark, path)
    rows = rows.withColumn("customer_name", F.when(listed, "Unknown Customer").otherwise(F.col("customer_name")))
    return Counter(map(str, rows.withColumn("customer_id", F.when(~listed, F.col("customer_id"))).collect()))


def files(path):
    return {p.relative_to(path): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_only_partitions_with_listed_customers_are_rewritten(spark, lake):
    customers = spark.createDataFrame([(i,) for i in IDS], "customer_id string")
    want, before = expected(spark, lake), files(lake)
    holding = {r[0] for r in lk.read_lake(spark, lake).where("customer_id = 'CUST-4242'").select("category").distinct().collect()}
    free = {r[0] for r in lk.read_lake(spark, lake).select("category").distinct().collect()} - holding
    assert holding and "Apparel" in free
    erasure.erase_customers(spark, lake, customers)
    after = files(lake)
    assert content(spark, lake) == want
    names = {"category=" + (c or "__HIVE_DEFAULT_PARTITION__").replace("/", "%2F") for c in free}
    assert {p.parts[0] for p in before.keys() & after.keys()} == names
    raw = spark.read.option("recursiveFileLookup", True).parquet(lake)
    assert raw.where("customer_id = 'CUST-4242'").count() == 0
    erasure.erase_customers(spark, lake, customers)
    assert files(lake) == after


def test_a_replacement_cut_short_is_finished_by_the_next_run(spark, lake, monkeypatch):
    customers = spark.createDataFrame([(i,) for i in IDS], "customer_id string")
    want = expected(spark, lake)
    note = erasure._note
    with monkeypatch.context() as broken:
        broken.setattr(erasure, "_note", lambda *a, placed: note(*a, placed=placed) if not placed else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_customers(spark, lake, customers)
    # As after a failure between the removal of an old partition and the arrival of the new one.
    part = next(p for p in Path(lake).glob("category=*") if p.name not in ("category=Apparel", "category=__HIVE_DEFAULT_PARTITION__"))
    lk.stored_rows(spark, lake).drop("category").limit(0).write.mode("overwrite").parquet(str(part))
    assert content(spark, lake) != want
    erasure.erase_customers(spark, lake, customers.limit(0))
    assert content(spark, lake) == want
