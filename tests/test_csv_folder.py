"""Loads of a folder of CSV files, written by the test."""

import tempfile
from pathlib import Path

import pytest

from orderlake.plans import csv_folder as cf
from orderlake.schema import RAW_CSV_COLUMNS

HEADER = ",".join(RAW_CSV_COLUMNS)


def line(number, price="2.50", status="COMPLETED", category="Toys"):
    return f'O{number},C1,"Ann, B.",Rome,{category},Kite,{price},2,0.0,Card,{status},2025-03-01 10:00:00'


@pytest.fixture
def folders():
    incoming, root = Path(tempfile.mkdtemp(dir="/tmp")), tempfile.mkdtemp(dir="/tmp")
    (incoming / "day 1+%.csv").write_text("\n".join([HEADER, line(1), line(1), line(2, "x"), "", line(3, "-1"), line(4, category="")]))
    (incoming / "more").mkdir()
    (incoming / "more" / "day2.csv").write_bytes("\r\n".join([HEADER, line(5, "NaN"), line(6), ""]).encode())
    (incoming / "header only.csv").write_text(HEADER + "\n")
    (incoming / "wrong.csv").write_text("a,b\n" + line(7) + "\n")
    return incoming, root


def accounts(spark, root):
    rows = cf.loaded_files(cf.csv_orders_lake(spark, root)).collect()
    assert all(r["data_lines"] == r["quarantined_lines"] + r["invalid_rows"] + r["loaded_rows"] for r in rows)
    return sorted(tuple(r)[1:] for r in rows)


def test_each_file_is_loaded_once(spark, folders, monkeypatch):
    incoming, root = map(str, folders)
    with monkeypatch.context() as broken:
        broken.setattr(cf.VersionedLake, "commit", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cf.load_new_files(spark, incoming, root)
    lake = cf.csv_orders_lake(spark, root)
    assert lake.rows().count() == 0 and accounts(spark, root) == []

    first = cf.load_new_files(spark, incoming, root)
    assert accounts(spark, root) == [(0, 0, 0, 0, None), (1, 1, 0, 0, None), (2, 1, 0, 1, 5.0), (5, 1, 1, 3, 15.0)]
    assert cf.load_new_files(spark, incoming, root) == first

    (folders[0] / "day3.csv").write_text("\n".join([HEADER, line(8), line(9, status="PENDING")]))
    second = cf.load_new_files(spark, incoming, root)
    assert first.parts < second.parts
    assert sorted(r["order_id"] for r in lake.rows().collect()) == ["O1", "O1", "O4", "O6", "O8", "O9"]
    assert lake.rows(first).count() == 4
    bad = {(Path(r["file_name"]).name, r["line_no"], r["reason"]) for r in cf.quarantined_lines(lake).collect()}
    assert {(n, reason) for _, n, reason in bad} == {(4, "bad_value"), (2, "bad_value"), (2, "header")}
    payments = lake.table("reports/payment_summary", "payment_method string, total_revenue double", second)
    assert [tuple(r)[:2] for r in payments.collect()] == [("Card", 25.0)]


def test_lines_of_a_large_file_are_numbered_over_all_blocks(spark, monkeypatch):
    folder = Path(tempfile.mkdtemp(dir="/tmp"))
    lines = [f"{i} " + "x" * (i % 50) for i in range(1, 3001)]
    (folder / "big.csv").write_text("\n".join(lines))
    (folder / "other.csv").write_text("not read")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        files = spark.read.format("binaryFile").load(str(folder)).where("path LIKE '%big.csv'").selectExpr("_metadata.file_path").first()
        found = cf.numbered_lines(spark, str(folder), [files[0]]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["line"] for r in sorted(found, key=lambda r: r["line_no"])] == lines
    assert {r["line_no"] for r in found} == set(range(1, 3001))
