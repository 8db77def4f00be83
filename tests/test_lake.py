"""Lake round trips, partition pruning, replacement, compaction and CSV round trips."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from orderlake.operators.cleaning import clean_transactions
from orderlake.schema import LAKE_SCHEMA, RAW_SCHEMA
from orderlake.sources import lake as lk


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def raw_row(oid, category, name="Ana", price=10.0):
    """A made-up order for the test."""
    return (oid, "C1", name, "Oslo", category, "Kite", price, 1, 0.1, "Card", "COMPLETED", ts("2025-03-01 10:00:00"), ts("2025-03-01 11:00:00"))


@pytest.fixture()
def area(tmp_path):
    return str(tmp_path)


def test_categories_round_trip_and_null_shares_default(spark, area):
    cats = ["Health/Beauty", "Home & Garden", "Audio & Video", "007", "", None]
    raw = spark.createDataFrame([raw_row(f"O{i}", c) for i, c in enumerate(cats)], RAW_SCHEMA)
    lk.write_lake(clean_transactions(raw), f"{area}/lake")
    back = lk.read_lake(spark, f"{area}/lake")
    assert back.columns[-1] == "category"
    got = sorted((r["order_id"], r["category"]) for r in back.collect())
    assert got == [("O0", "Health/Beauty"), ("O1", "Home & Garden"), ("O2", "Audio & Video"), ("O3", "007"), ("O4", None), ("O5", None)]
    parts = [tuple(r) for r in lk.lake_partitions(back).orderBy("position").collect()]
    assert parts == [(None, 1), ("007", 2), ("Audio & Video", 3), ("Health/Beauty", 4), ("Home & Garden", 5)]


def test_overwrite_removes_absent_categories(spark, area):
    path = f"{area}/lake"
    lk.write_lake(clean_transactions(spark.createDataFrame([raw_row("O1", "A"), raw_row("O2", "B")], RAW_SCHEMA)), path)
    lk.write_lake(clean_transactions(spark.createDataFrame([raw_row("O3", "A")], RAW_SCHEMA)), path)
    assert [r["order_id"] for r in lk.read_lake(spark, path).collect()] == ["O3"]


def test_category_scan_prunes_partitions(spark, area):
    path = f"{area}/lake"
    raw = spark.createDataFrame([raw_row(f"O{i}", c) for i, c in enumerate(["A", "B", "C/D"])], RAW_SCHEMA)
    lk.write_lake(clean_transactions(raw), path)
    scan = lk.read_lake(spark, path, categories=["C/D", "a"])
    assert [r["order_id"] for r in scan.collect()] == ["O2"]
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [category" in plan and "C/D" in plan
    files = {r[0] for r in scan.select(F.col("_metadata.file_path")).distinct().collect()}
    assert files and all("/category=C%" in f for f in files)


def test_replace_partitions_touches_only_given_ones(spark, area):
    path = f"{area}/lake"
    lk.write_lake(clean_transactions(spark.createDataFrame([raw_row("O1", "A"), raw_row("O2", "B")], RAW_SCHEMA)), path)
    before_b = sorted(glob.glob(f"{path}/category=B/*.parquet"))
    new = clean_transactions(spark.createDataFrame([raw_row("O9", "A")], RAW_SCHEMA)).select(*LAKE_SCHEMA.fieldNames())
    lk.replace_partitions(spark, path, new, f"{area}/staging", ["A"])
    assert sorted(glob.glob(f"{path}/category=B/*.parquet")) == before_b
    assert sorted(r["order_id"] for r in lk.read_lake(spark, path).collect()) == ["O2", "O9"]


def test_replace_partitions_can_empty_a_partition(spark, area):
    path = f"{area}/lake"
    lk.write_lake(clean_transactions(spark.createDataFrame([raw_row("O1", "A"), raw_row("O2", "B")], RAW_SCHEMA)), path)
    moved = clean_transactions(spark.createDataFrame([raw_row("O1", "B")], RAW_SCHEMA)).select(*LAKE_SCHEMA.fieldNames())
    b_rows = lk.read_lake(spark, path).where("category = 'B'").select(*LAKE_SCHEMA.fieldNames())
    lk.replace_partitions(spark, path, moved.unionByName(b_rows), f"{area}/staging", ["A", "B"])
    assert sorted((r["order_id"], r["category"]) for r in lk.read_lake(spark, path).collect()) == [("O1", "B"), ("O2", "B")]


def test_compaction_keeps_rows_and_bounds_files(spark, area):
    path = f"{area}/lake"
    raw = spark.createDataFrame([raw_row(f"O{i}", "AB"[i % 2]) for i in range(40)], RAW_SCHEMA)
    clean_transactions(raw).repartition(10).write.partitionBy("category").parquet(path)
    before = sorted(tuple(r) for r in lk.read_lake(spark, path).collect())
    assert len(glob.glob(f"{path}/category=A/*.parquet")) > 1
    lk.compact_lake(spark, path, f"{area}/staging")
    assert sorted(tuple(r) for r in lk.read_lake(spark, path).collect()) == before
    for c in "AB":
        assert len(glob.glob(f"{path}/category={c}/*.parquet")) == 1


def test_csv_round_trip_keeps_text(spark, area):
    # Made-up texts for the test: commas, quotes, Unicode, spaces, empty and null.
    names = ['Vey, Ana', 'Say "hi"', "Ōkubo 美玲", "  padded  ", "", None]
    raw = spark.createDataFrame([raw_row(f"O{i}", "A", n) for i, n in enumerate(names)], RAW_SCHEMA)
    raw = raw.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 0.123456 SECONDS"))
    raw = raw.union(spark.createDataFrame([raw_row("N", "A", "x", float("nan"))], RAW_SCHEMA))
    lk.write_csv(raw, f"{area}/csv")
    back = {r["order_id"]: r for r in lk.read_csv(spark, f"{area}/csv", RAW_SCHEMA).collect()}
    for i, n in enumerate(names):
        assert back[f"O{i}"]["customer_name"] == (n or None)
        assert back[f"O{i}"]["ingested_at"] == dt.datetime(2025, 3, 1, 11, 0, 0, 123456)
    assert back["N"]["unit_price"] != back["N"]["unit_price"]


def test_preview_export_is_one_file(spark, area):
    raw = spark.createDataFrame([raw_row(f"O{i:03d}", "AB"[i % 2]) for i in range(80)], RAW_SCHEMA)
    lk.write_lake(clean_transactions(raw), f"{area}/lake")
    lk.export_preview(lk.read_lake(spark, f"{area}/lake"), f"{area}/preview")
    assert len(glob.glob(f"{area}/preview/*.csv")) == 1
    back = lk.read_csv(spark, f"{area}/preview", LAKE_SCHEMA)
    assert sorted(r["order_id"] for r in back.collect()) == [f"O{i:03d}" for i in range(50)]
    assert os.path.getsize(glob.glob(f"{area}/preview/*.csv")[0]) > 0


def test_large_category_spreads_over_files(spark, area):
    raw = spark.createDataFrame([raw_row(f"O{i}", "A") for i in range(30)], RAW_SCHEMA)
    lk.write_lake(clean_transactions(raw), f"{area}/lake", max_records_per_file=10)
    assert len(glob.glob(f"{area}/lake/category=A/*.parquet")) >= 3
    assert lk.read_lake(spark, f"{area}/lake").count() == 30


def test_large_csv_exports_are_cut_into_files(spark, tmp_path):
    rows = spark.range(0, 10, 1, 1).selectExpr("id", "concat('line ', id, '\n next') AS note")
    lk.write_csv(rows, f"{tmp_path}/cut", max_records_per_file=4)
    lk.write_csv(rows, f"{tmp_path}/whole", single_file=True, max_records_per_file=4)
    assert [len(list((tmp_path / name).glob("*.csv"))) for name in ("cut", "whole")] == [3, 1]
    assert sorted(lk.read_csv(spark, f"{tmp_path}/cut", rows.schema).collect()) == sorted(rows.collect())


def test_kept_rows_are_written_where_they_are_read(spark, area):
    path = f"{area}/lake"
    raw = spark.createDataFrame([raw_row(f"O{i}", "AB"[i % 2]) for i in range(40)], RAW_SCHEMA)
    lk.write_lake(clean_transactions(raw), path)
    stored = lk.read_lake(spark, path)
    changed = stored.where("order_id = 'O2'").withColumn("city", F.lit("Rome"))
    kept = stored.where("category = 'A' AND order_id <> 'O2'")
    lk.replace_partitions(spark, path, changed, f"{area}/staging", kept=kept)
    back = {r["order_id"]: r["city"] for r in lk.read_lake(spark, path).collect()}
    assert back == {f"O{i}": "Rome" if i == 2 else "Oslo" for i in range(40)}
    assert [r["order_id"] for r in spark.read.parquet(f"{area}/staging").collect()] == ["O2"]


def test_a_partition_left_with_kept_rows_is_not_emptied(spark, area):
    path = f"{area}/lake"
    lk.write_lake(clean_transactions(spark.createDataFrame([raw_row(f"O{i}", "AAB"[i]) for i in range(3)], RAW_SCHEMA)), path)
    stored = lk.read_lake(spark, path)
    lk.replace_partitions(spark, path, stored.limit(0), f"{area}/staging", ["A", "B"], kept=stored.where("order_id = 'O0'"))
    assert [r["order_id"] for r in lk.read_lake(spark, path).collect()] == ["O0"]


def test_every_compacted_file_has_a_task_of_its_own(spark, area):
    path = f"{area}/lake"
    categories = "ABCDEFGH"
    clean_transactions(spark.createDataFrame([raw_row(f"O{i}", categories[i % 8]) for i in range(40)], RAW_SCHEMA)).write.partitionBy("category").parquet(path)
    lk.compact_lake(spark, path, f"{area}/staging")
    tasks = {os.path.basename(f).split("-")[1] for f in glob.glob(f"{path}/category=*/*.parquet")}
    assert len(tasks) == len(categories)
