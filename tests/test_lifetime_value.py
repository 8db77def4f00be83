"""Expected customer revenue against what customers spent afterwards."""

import datetime as dt

from pyspark.sql import functions as F

from orderlake.plans import queries as q


def test_estimate_beats_the_mean_and_ranks_like_past_revenue(spark, sf001):
    got = q.customer_lifetime_value(spark, sf001).toPandas()
    assert got.customer_id.is_unique and (got.expected_revenue >= 0).all() and (got.orders > 0).all()
    error = (got.expected_revenue - got.actual_revenue).abs().mean()
    assert error <= (got.actual_revenue.mean() - got.actual_revenue).abs().mean()
    past = got.orders * got.mean_order_value.fillna(0)
    ranks = got.actual_revenue.rank()
    assert got.expected_revenue.rank().corr(ranks) >= past.rank().corr(ranks) - 0.03


def test_estimate_ignores_what_comes_after_the_cutoff(spark, sf001):
    from orderlake.operators.customers import customer_lifetime_value

    cleaned = q.clean_transactions(spark, sf001)
    before = cleaned.where(F.col("order_timestamp") < F.lit(dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)))
    columns = ["customer_id", "orders", "mean_order_value", F.round("expected_revenue", 6)]
    a, b = (set(map(tuple, customer_lifetime_value(rows).select(*columns).collect())) for rows in (cleaned, before))
    assert a == b
