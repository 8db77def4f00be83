"""Distributed "how many rows are strictly below me" without a global window.

A window with no partition key sorts the whole input in one task. Here the
input is first reduced to one row per distinct value with its count; the
distinct values are cut into buckets at approximate quantiles (a bounded list
of boundaries, fetched once), ranks are computed inside each bucket by a
partitioned window, and per-bucket offsets come from a window over at most
``buckets`` rows. The result is exact; only the bucket boundaries are
approximate, and they just balance the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.spread import join_per_key


def bucket_bounds(df: DataFrame, values: dict[str, Column], buckets: int = 64) -> dict[str, list]:
    """Approximate quantile boundaries of several measures, from one aggregation job."""
    fractions = [i / buckets for i in range(1, buckets)]
    row = df.agg(*[F.percentile_approx(v, fractions, 10000).alias(k) for k, v in values.items()]).first()
    return {k: sorted(set((row[k] if row is not None else None) or [])) for k in values}


def count_strictly_below(
    df: DataFrame, value: Column, out: str, buckets: int = 64, bounds: list | None = None
) -> DataFrame:
    """``df`` with ``out``: the number of rows of ``df`` whose value is strictly less than this row's.

    Rows with a null value get null. ``bounds`` (from ``bucket_bounds``)
    saves the job that finds the bucket boundaries.
    """
    keyed = df.withColumn("_v", value)
    hist = keyed.where(F.col("_v").isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("_cnt"))
    if bounds is None:
        bounds = bucket_bounds(hist, {"b": F.col("_v")}, buckets)["b"]
    if bounds:
        arr = F.array(*[F.lit(b) for b in bounds])
        bucket = F.size(F.filter(arr, lambda b: b < F.col("_v")))
    else:
        bucket = F.lit(0)
    hist = hist.withColumn("_bucket", bucket)
    offsets = hist.groupBy("_bucket").agg(F.sum("_cnt").alias("_bucket_rows"))
    offsets = offsets.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_rows").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    inside = Window.partitionBy("_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        hist.withColumn("_inside", F.coalesce(F.sum("_cnt").over(inside), F.lit(0)))
        .join(F.broadcast(offsets), "_bucket")
        .select("_v", (F.col("_offset") + F.col("_inside")).alias(out))
    )
    return join_per_key(keyed, ranked, ["_v"], "left").drop("_v")
