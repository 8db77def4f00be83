"""Cleaning rules and reports on hand-written rows covering the easy-to-get-wrong cases."""

import datetime as dt

import pytest

from orderlake.operators import cleaning, reports
from orderlake.schema import RAW_SCHEMA


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


# Made-up orders for the test: each row exercises one rule (see the comment beside it).
ROWS = [
    ("E01", "C1", "Ana", "Oslo", "Toys", "Kite", 10.00, 2, 0.10, "card", "COMPLETED", ts("2025-01-31 23:59:59")),  # last second of a month
    ("E02", "C1", "", "Oslo", "Toys", "Ball", 18.00, 1, 0.0, "card", "COMPLETED", ts("2025-02-01 00:00:00")),  # empty name
    ("E03", "C1", "Ana", None, "Toys", "Drum", 8.54, 1, 0.25, "cash", "COMPLETED", ts("2025-02-01 00:00:00")),  # 2.135 rounds up
    ("E04", "C2", "Bo", "Lima", "Toys", "Yoyo", 8.10, 1, 0.15, "cash", "COMPLETED", ts("2025-03-01 08:00:00")),  # 1.215 in doubles
    ("E05", "C2", "Bo", "Lima", "Home & Garden", "Rake", 30.00, 1, None, "card", "COMPLETED", ts("2025-03-02 08:00:00")),  # null discount
    ("E06", "C2", "Bo", "Lima", "Home & Garden", "Hose", 20.00, 1, 0.0, None, "COMPLETED", None),  # null time and payment
    ("E07", "C3", "Cy", "Oslo", "Toys", "Kite", 10.00, 1, 0.0, "card", "RETURNED", ts("2025-04-01 12:00:00")),
    ("E08", "C3", "Cy", "Oslo", "Toys", "Kite", 10.00, 1, 0.0, "card", None, ts("2025-04-02 12:00:00")),  # null status
    ("E09", "C3", "Cy", "Oslo", "Toys", "Kite", 10.00, 1, 0.0, "card", "completed", ts("2025-04-03 12:00:00")),  # case matters
    ("E10", "C3", "Cy", "Oslo", "Toys", "Kite", 10.00, -1, 0.0, "card", "COMPLETED", ts("2025-04-04 12:00:00")),  # dropped
    ("E11", "C3", "Cy", "Oslo", "Toys", "Kite", 0.00, 1, 0.0, "card", "COMPLETED", ts("2025-04-05 12:00:00")),  # dropped
    ("E12", "C3", "Cy", "Oslo", "Toys", "Kite", 10.00, None, 0.0, "card", "COMPLETED", ts("2025-04-06 12:00:00")),  # dropped
    (None, "C3", "Cy", "Oslo", "Toys", "Kite", 10.00, 1, 0.0, "card", "COMPLETED", ts("2025-04-07 12:00:00")),  # dropped
]


@pytest.fixture(scope="module")
def raw(spark):
    arrival = ts("2025-05-01 00:00:00")
    return spark.createDataFrame([r + (arrival,) for r in ROWS], RAW_SCHEMA)


@pytest.fixture(scope="module")
def cleaned(raw):
    return cleaning.clean_transactions(raw)


def by_id(df, *cols):
    return {r["order_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_money_columns(cleaned):
    got = by_id(cleaned, "gross_amount", "discount_amount", "net_revenue", "is_successful_sale")
    assert got == {
        "E01": (20.0, 2.0, 18.0, True),
        "E02": (18.0, 0.0, 18.0, True),
        "E03": (8.54, 2.14, 6.4, True),
        "E04": (8.1, 1.21, 6.89, True),
        "E05": (30.0, None, None, True),
        "E06": (20.0, 0.0, 20.0, True),
        "E07": (10.0, 0.0, 0.0, False),
        "E08": (10.0, 0.0, 0.0, None),
        "E09": (10.0, 0.0, 0.0, False),
    }


def test_filled_text_and_date_parts(cleaned):
    got = by_id(cleaned, "customer_name", "city", "order_date", "order_month", "order_hour")
    assert got["E01"] == ("Ana", "Oslo", dt.date(2025, 1, 31), "2025-01", 23)
    assert got["E02"][0] == "Unknown Customer"
    assert got["E03"][1] == "Unknown City"
    assert got["E06"][2:] == (None, None, None)


def test_date_parts_ignore_session_time_zone(spark, raw):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = by_id(cleaning.clean_transactions(raw), "order_date", "order_hour")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got["E01"] == (dt.date(2025, 1, 31), 23)


def test_audit(raw):
    assert cleaning.cleaning_audit(raw).first().asDict() == {"raw_rows": 13, "valid_rows": 9, "dropped_rows": 4}


def test_category_summary(cleaned):
    got = {tuple(r) for r in reports.category_summary(cleaned).collect()}
    assert got == {("Toys", 49.29, 4, 5, 12.32, 2), ("Home & Garden", 20.0, 2, 2, 20.0, 1)}


def test_payment_summary_and_order(cleaned):
    rows = [tuple(r) for r in reports.payment_summary(cleaned).collect()]
    assert rows == [("card", 3, 36.0, 18.0), (None, 1, 20.0, 20.0), ("cash", 2, 13.29, 6.65)]
    positions = [r["report_position"] for r in reports.sorted_report(cleaned).orderBy("report_position").collect()]
    assert positions == [1, 2, 3]


def test_top_cities(cleaned):
    got = [tuple(r) for r in reports.top_cities(cleaned).collect()]
    assert got == [("Oslo", 2, 36.0, 18.0), ("Lima", 3, 26.89, 13.45)]


def test_nan_price_passes_validation_and_propagates(spark):
    row = ("N1", "C", "N", "X", "Toys", "Kite", float("nan"), 1, 0.1, "card", "COMPLETED", ts("2025-01-01 00:00:00"), ts("2025-01-01 00:00:00"))
    out = cleaning.clean_transactions(spark.createDataFrame([row], RAW_SCHEMA)).first()
    assert out["gross_amount"] != out["gross_amount"]
    summary = reports.category_summary(cleaning.clean_transactions(spark.createDataFrame([row], RAW_SCHEMA))).first()
    assert summary["total_net_revenue"] is None and summary["avg_order_value"] is None


def test_cleaning_never_shuffles(cleaned):
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
