"""Laws that hold between queries on the full sf0.01 tables, and helpers checked by brute force."""

import pytest
from pyspark.sql import functions as F

from orderlake.operators import ranking, reports
from orderlake.plans import queries as q


def test_audit_law(spark, sf001):
    r = q.cleaning_audit(spark, sf001).first()
    assert r["raw_rows"] == r["valid_rows"] + r["dropped_rows"]
    assert r["valid_rows"] == q.clean_transactions(spark, sf001).count()


def test_revenue_totals_agree(spark, sf001):
    def total(df, col):
        return df.agg(F.sum(F.col(col).cast("decimal(38,2)"))).first()[0]

    a = total(q.category_summary(spark, sf001), "total_net_revenue")
    b = total(q.payment_summary(spark, sf001), "total_revenue")
    c = total(q.product_revenue(spark, sf001), "product_revenue")
    assert a == b == c


def test_results_do_not_depend_on_partitioning(spark, sf001):
    cleaned = q.clean_transactions(spark, sf001)
    a = {tuple(r) for r in reports.category_summary(cleaned).collect()}
    b = {tuple(r) for r in reports.category_summary(cleaned.repartition(13, "order_id")).collect()}
    assert a == b


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_count_strictly_below_matches_brute_force(spark, buckets):
    values = [5, 3, 3, None, 9, 1, 3, 5, 7, 7, 7, 2]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["below"] for r in ranking.count_strictly_below(df, F.col("v"), "below", buckets).collect()}
    present = [v for v in values if v is not None]
    want = {i: (None if v is None else sum(1 for x in present if x < v)) for i, v in enumerate(values)}
    assert got == want
