"""Status merges, latest-version merges and idempotent daily loads."""

import datetime as dt

import pytest

from orderlake.operators.cleaning import clean_transactions
from orderlake.operators.reports import category_summary, revenue_restatement
from orderlake.schema import RAW_SCHEMA, STATUS_UPDATE_SCHEMA


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def raw_row(oid, category="A", status="PENDING", arrived="2025-03-01 11:00:00", qty=1, ordered="2025-03-01 10:00:00"):
    """A made-up order for the test."""
    return (oid, "C1", "Ana", "Oslo", category, "Kite", 10.0, qty, 0.1, "Card", status, ts(ordered), ts(arrived))


# Made-up status changes for the test: ties, a null status, lower case and an unknown order.
UPDATES = [
    (1, "O1", "COMPLETED", ts("2025-03-02 00:00:00"), None),
    (2, "O1", "CANCELLED", ts("2025-03-03 00:00:00"), "late"),
    (3, "O1", "RETURNED", ts("2025-03-03 00:00:00"), None),  # ties on time: larger id wins
    (4, "O2", None, ts("2025-03-09 00:00:00"), None),  # ignored
    (5, "O2", "completed", ts("2025-03-02 00:00:00"), None),  # lower case is not a sale
    (6, "O9", "COMPLETED", ts("2025-03-02 00:00:00"), None),  # unknown order
    (7, "O3", "COMPLETED", ts("2025-03-02 00:00:00"), None),
]


@pytest.fixture()
def cleaned(spark):
    return clean_transactions(spark.createDataFrame([raw_row("O1"), raw_row("O2"), raw_row("O3"), raw_row("O4")], RAW_SCHEMA))


def test_revenue_restatement_counts_lost_and_gained_sales(spark):
    # Made-up orders: O1 was a sale and is returned, O3 becomes a sale, O4 stays pending.
    rows = [raw_row("O1", "A", "COMPLETED"), raw_row("O3", "A"), raw_row("O4", "B")]
    cleaned = clean_transactions(spark.createDataFrame(rows, RAW_SCHEMA))
    out = revenue_restatement(cleaned, spark.createDataFrame(UPDATES, STATUS_UPDATE_SCHEMA))
    assert {tuple(r) for r in out.collect()} == {("A", "2025-03", 9.0, 9.0, 1, 1), ("B", "2025-03", 0.0, 0.0, 0, 0)}
