"""Approximate aggregates and repeatable sampling for very large feeds.

Sketches are mergeable, fixed-size summaries: each task builds one per group
and the shuffle moves sketches, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import nan_to_null
from orderlake.operators.cleaning import clean_transactions, completed_orders
from orderlake.operators.spread import ROWS_PER_TASK, equal_rows_together
from orderlake.schema import COMPLETED, RAW_SCHEMA
from orderlake.session import materialize


def approx_unique_customers(cleaned: DataFrame, lg_config_k: int = 14, completed: str = COMPLETED) -> DataFrame:
    """Exact order count and an HLL estimate of distinct customers per category.

    The HyperLogLog sketch with 2^14 slots has a relative standard error near
    0.8%; for small counts it keeps exact coupon lists, so it returns the
    exact count there.
    """
    return (
        completed_orders(cleaned, completed)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("exact_orders"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("approx_customers"),
        )
    )


def approx_order_value_quantiles(
    cleaned: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
    completed: str = COMPLETED,
) -> DataFrame:
    """Approximate quantiles of order value per category (rank error at most n / ``accuracy``)."""
    rows = completed_orders(cleaned, completed).where(nan_to_null(F.col("net_revenue")).isNotNull())
    names = ["p" + f"{q * 100:g}".replace(".", "_") for q in quantiles]
    agg = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("net_revenue", list(quantiles), accuracy).alias("_q"),
    )
    return agg.select("category", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_products(cleaned: DataFrame, share: float = 0.01, completed: str = COMPLETED) -> DataFrame:
    """Products holding at least ``share`` of completed orders, with their order counts.

    Counting per product aggregates partially inside each task, so only one
    row per product and task crosses the shuffle; the counts are therefore
    exact at the cost of a sketch. The total is one number, summed over the
    per-product table before the share threshold is applied.
    """
    counts = materialize(
        completed_orders(cleaned, completed)
        .groupBy("category", "product_name")
        .agg(F.count(F.lit(1)).alias("approx_orders"))
    )
    total = counts.agg(F.sum("approx_orders")).first()[0] or 0
    return counts.where(F.col("approx_orders") >= F.lit(share) * F.lit(total))


def stratified_sample(cleaned: DataFrame, fraction: float = 0.1, seed: int = 42, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keep each cleaned row independently with probability ``fraction``, repeatably.

    The draw for a row is a hash of (seed, row content, copy number), so it
    does not depend on partitioning. Identical rows are grouped first and
    numbered 1..copies, which gives each copy its own independent draw; a
    task groups about ``rows_per_task`` rows. Every category is
    sampled at the same rate, so each stratum keeps about ``fraction`` of
    its rows. Only the raw columns are grouped and drawn; cleaning the drawn
    rows again, which changes nothing in them, restores the derived columns.
    """
    cols = [c for c in RAW_SCHEMA.fieldNames() if c in cleaned.columns]
    copies = equal_rows_together(cleaned.select(*cols), rows_per_task).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    expanded = copies.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))
    bits = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("_copy"), *[F.col(c) for c in cols]), F.lit(bits)) / F.lit(float(bits))
    return clean_transactions(expanded.where(u < F.lit(fraction)).select(*cols)).select(*cleaned.columns)
