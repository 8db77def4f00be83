"""The reports that the batch jobs write, read back, and plain sums within rounding of the exact ones."""

import tempfile

import pytest

from orderlake.operators import cleaning, reports
from orderlake.plans import queries
from tests.compare import duck

SQL = {
    "cleaning_audit": cleaning.CLEANING_AUDIT_SQL,
    "category_summary": reports.CATEGORY_SUMMARY_SQL,
    "payment_summary": reports.PAYMENT_SUMMARY_SQL,
    "top_cities": reports.TOP_CITIES_SQL,
}


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


def test_plain_category_revenue_is_the_exact_sum_within_rounding(spark, data):
    plain = {r["category"]: r["revenue"] for r in queries.category_revenue(spark, data).collect()}
    con = duck(data)
    exact = con.execute(f"SELECT category, SUM(TRY_CAST(net_revenue AS DECIMAL(18,2)))::DOUBLE FROM ({cleaning.COMPLETED_ORDERS_SQL}) GROUP BY category")
    exact = dict(exact.fetchall())
    assert plain.keys() == exact.keys()
    assert all(plain[c] == pytest.approx(exact[c], rel=1e-12) for c in plain)
