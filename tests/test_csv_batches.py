"""CSV batch lines: permissive typed ingest, strict quarantine and header checks on hand-made files."""

import datetime as dt

import pytest

from orderlake.schema import CSV_LINES_SCHEMA
from orderlake.sources import csv_batches as cb

HEADER = "order_id,customer_id,customer_name,city,category,product_name,unit_price,quantity,discount_percent,payment_method,order_status,order_timestamp"
GOOD = "O1,C1,Ana,Oslo,Toys,Kite,10.50,2,0.1,Card,COMPLETED,2025-03-04 10:11:12"

# Made-up batch files for the test; each line carries one defect named beside it.
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, GOOD),
    ("a.csv", 3, GOOD),  # repeated line, kept
    ("a.csv", 4, 'O2,C2,"Vey, Ana","Say ""hi""",Toys,Kite,1.00,1,0,Card,PENDING,2025-03-04 10:11:12\r'),  # quotes, CR
    ("a.csv", 5, ""),  # blank line
    ("a.csv", 6, "O3,C3,Bo,Lima,Toys,Kite,$12.50,2.0,0.1,Card,COMPLETED,2025/03/04 10:11:12"),  # bad values
    ("a.csv", 7, "O4,C4,Bo,Lima,Toys,Kite,NaN,1,0.1"),  # short line
    ("a.csv", 8, GOOD.replace("O1", "O5") + ",x,y"),  # two extra fields
    ("a.csv", 9, GOOD.replace("O1", "")),  # missing id
    ("a.csv", 10, "O6,C6,  Cy  ,Rome,Toys,Kite,3,1,,Card,completed ,not-a-time"),  # spaces kept, bad time
    ("b.csv", 1, "﻿" + HEADER.upper()),  # byte-order mark and upper case: still good
    ("b.csv", 2, GOOD.replace("O1", "B1")),
    ("c.csv", 1, HEADER.replace("city,category", "category,city")),  # swapped columns
    ("c.csv", 2, GOOD.replace("O1", "C1")),
    ("c.csv", 3, "\r"),  # only a carriage return: blank
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, CSV_LINES_SCHEMA)


def test_header_check(lines):
    got = {r["file_name"]: (r["header_ok"], r["data_lines"]) for r in cb.header_check(lines).collect()}
    assert got == {"a.csv": (True, 8), "b.csv": (True, 1), "c.csv": (False, 1)}


def test_permissive_ingest(lines):
    rows = {(r["file_name"], r["line_no"]): r for r in cb.parse_lines(lines).collect()}
    assert len(rows) == 10
    r = rows[("a.csv", 2)]
    assert (r["unit_price"], r["quantity"], r["order_timestamp"]) == (10.5, 2, dt.datetime(2025, 3, 4, 10, 11, 12))
    r = rows[("a.csv", 4)]
    assert (r["customer_name"], r["city"], r["order_timestamp"]) == ("Vey, Ana", 'Say "hi"', dt.datetime(2025, 3, 4, 10, 11, 12))
    r = rows[("a.csv", 6)]
    assert (r["unit_price"], r["quantity"], r["order_timestamp"]) == (None, None, None)
    r = rows[("a.csv", 7)]
    assert r["unit_price"] != r["unit_price"] and r["payment_method"] is None and r["order_timestamp"] is None
    assert rows[("a.csv", 8)]["order_status"] == "COMPLETED"
    assert rows[("a.csv", 9)]["order_id"] is None
    r = rows[("a.csv", 10)]
    assert (r["customer_name"], r["order_status"], r["discount_percent"]) == ("  Cy  ", "completed ", None)


def test_quarantine_reasons(lines):
    classified = cb.classify_lines(lines)
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in cb.quarantine(classified).collect()}
    assert got == {
        ("a.csv", 6): "bad_value",
        ("a.csv", 7): "field_count",
        ("a.csv", 8): "field_count",
        ("a.csv", 9): "missing_id",
        ("a.csv", 10): "bad_value",
        ("c.csv", 2): "header",
    }
    clean = {(r["file_name"], r["line_no"]) for r in cb.clean_lines(classified).collect()}
    assert clean == {("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 2)}


def test_very_long_quoted_field(spark):
    # A made-up line with one field of 100,000 characters and a comma inside.
    name = "a," + "b" * 100_000
    line = f'O1,C1,"{name}",Oslo,Books,Kite,10.0,1,0.1,Card,COMPLETED,2025-03-01 10:00:00'
    lines = spark.createDataFrame([("f", 1, cb.EXPECTED_HEADER), ("f", 2, line)], "file_name string, line_no int, line string")
    row = cb.classify_lines(lines).first()
    assert row["reason"] is None and row["customer_name"] == name
