"""Customer analytics: lifetime summaries, cohorts, first orders and RFM scores.

All of them are aggregations keyed by customer, so partial aggregation
collapses a heavy customer's rows inside each task before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import exact_sum, mean_to_cents, summed_count
from orderlake.functions.money import cents_sql, exact_sum_sql, from_cents, mean_to_cents_sql, to_cents
from orderlake.functions.time import utc_date
from orderlake.operators.cleaning import COMPLETED_ORDERS_SQL, completed_orders
from orderlake.operators.ranking import bucket_bounds, count_strictly_below
from orderlake.session import materialize
from orderlake.schema import COMPLETED


def customer_summary(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Lifetime completed orders, units, exact revenue, mean order and first/last order time per customer."""
    net = F.col("net_revenue")
    total = exact_sum(net)
    return (
        completed_orders(cleaned, completed)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").alias("units"),
            total.alias("revenue"),
            mean_to_cents(total, summed_count(net)).alias("avg_order_value"),
            F.min("order_timestamp").alias("first_order_at"),
            F.max("order_timestamp").alias("last_order_at"),
        )
    )


def top_customers(cleaned: DataFrame, k: int = 10, completed: str = COMPLETED) -> DataFrame:
    """The ``k`` customers with the highest revenue (ties by id), numbered from 1.

    ``orderBy().limit()`` is a distributed top-k; the numbering window then
    runs over at most ``k`` rows.
    """
    top = (
        customer_summary(cleaned, completed)
        .where(F.col("customer_id").isNotNull())
        .orderBy(F.desc_nulls_last("revenue"), F.asc("customer_id"))
        .limit(k)
        .select("customer_id", "revenue", "orders")
    )
    order = Window.orderBy(F.desc_nulls_last("revenue"), F.asc("customer_id"))
    return top.withColumn("position", F.row_number().over(order).cast("int"))


def _month_index(month: str) -> F.Column:
    c = F.col(month)
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")


def customer_cohorts(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Active customers per (first-order month, months since), with the cohort size."""
    active = (
        completed_orders(cleaned, completed)
        .where(F.col("customer_id").isNotNull() & F.col("order_month").isNotNull())
        .select("customer_id", "order_month")
        .distinct()
    )
    cohort = active.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohort, "customer_id")
        .withColumn("months_since", (_month_index("order_month") - _month_index("cohort_month")).cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "active_customers", "cohort_size")


def new_vs_returning_revenue(cleaned: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Monthly revenue of customers' first orders against their repeat orders.

    A customer's first order is the least (order_timestamp, order_id,
    ingested_at) row, found by a ``min`` over a struct: a plain aggregation,
    so it needs no per-customer sort. Repeat revenue is the month's exact
    total minus the first orders' exact revenue.
    """
    rows = completed_orders(cleaned, completed).where(
        F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull()
    )
    cents = to_cents(F.col("net_revenue"))
    firsts = (
        rows.groupBy("customer_id")
        .agg(F.min(F.struct("order_timestamp", "order_id", "ingested_at", "order_month", cents.alias("c"))).alias("f"))
        .groupBy(F.col("f.order_month").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("new_customers"), F.sum("f.c").alias("_new"))
    )
    totals = rows.groupBy("order_month").agg(F.sum(cents).alias("_all"))
    zero = F.lit(0).cast("long")
    return totals.join(firsts, "order_month", "left").select(
        "order_month",
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("long").alias("new_customers"),
        from_cents(F.coalesce(F.col("_new"), zero)).alias("new_revenue"),
        from_cents(F.coalesce(F.col("_all"), zero) - F.coalesce(F.col("_new"), zero)).alias("returning_revenue"),
    )


def customer_lifetime_value(
    cleaned: DataFrame,
    cutoff: dt.datetime = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc),
    horizon_days: int = 92,
    history_days: int = 273,
    prior_orders: float = 5.0,
) -> DataFrame:
    """Expected and actual revenue of each earlier customer in the ``horizon_days`` from ``cutoff`` on.

    The estimate is the customer's order rate over the last ``history_days``
    before the cut-off times its usual order value. That value leans on the
    typical order as if by ``prior_orders`` further orders, and single orders
    count between 0 and the 99th percentile, so mis-keyed prices don't
    carry into the future. Only orders before the cut-off are learned from.
    """
    day = F.lit(int(cutoff.timestamp()) * 1_000_000)
    since = (F.unix_micros("order_timestamp") - day) / F.lit(86_400_000_000)
    rows = completed_orders(cleaned).where("customer_id is not null and order_timestamp is not null")
    rows = rows.select("customer_id", F.nanvl("net_revenue", F.lit(None)).alias("net"), since.alias("day")).where(F.col("day") < horizon_days)
    past, net = F.col("day") < 0, F.col("net")
    # The mean of the middles of all ten deciles, which outliers don't move, and the most an order counts.
    levels = [*(0.05 + i / 10 for i in range(10)), 0.99]
    *middles, most = rows.where(past).agg(F.percentile_approx("net", levels, 10_000)).first()[0] or [0.0] * len(levels)
    mean = max(sum(middles) / len(middles), 0.0)
    earlier, later = F.when(past, net), F.when(~past, net)
    total = exact_sum(earlier)
    recent = F.count_if(past & (F.col("day") >= -history_days))
    bounded = F.when(earlier.isNotNull(), F.greatest(F.least(earlier, F.lit(most)), F.lit(0.0)))
    value = (F.coalesce(F.sum(bounded), F.lit(0.0)) + prior_orders * mean) / (F.count(earlier) + prior_orders)
    per_customer = rows.groupBy("customer_id").agg(
        F.count_if(past).alias("orders"),
        mean_to_cents(total, summed_count(earlier)).alias("mean_order_value"),
        (recent * value * (horizon_days / history_days)).alias("expected_revenue"),
        F.coalesce(exact_sum(later), F.lit(0.0)).alias("actual_revenue"),
    )
    return per_customer.where("orders > 0")


def customer_rfm_scores(
    cleaned: DataFrame, as_of: dt.date = dt.date(2026, 1, 1), completed: str = COMPLETED
) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-to-5 scores by rank.

    Each score is ``1 + floor(5 * w / n)``, where ``w`` counts customers that
    are strictly worse on the measure and ``n`` is the number of customers.
    """
    per = (
        completed_orders(cleaned, completed)
        .where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_timestamp").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum(to_cents(F.col("net_revenue"))), F.lit(0).cast("long")).alias("_money"),
        )
        .select(
            "customer_id",
            F.datediff(F.lit(as_of), utc_date(F.col("_last"))).cast("int").alias("recency_days"),
            "frequency",
            from_cents(F.col("_money")).alias("monetary"),
            "_money",
        )
    )
    per = materialize(per)
    n = per.count()
    if n == 0:
        return per.select(
            "customer_id", "recency_days", "frequency", "monetary",
            *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")],
        )
    measures = {"_wr": -F.col("recency_days"), "_wf": F.col("frequency"), "_wm": F.col("_money")}
    bounds = bucket_bounds(per, measures)
    scored = per
    for out, value in measures.items():
        scored = count_strictly_below(scored, value, out, bounds=bounds[out])

    def score(w: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(w) / F.lit(n))).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_wr").alias("r_score"),
        score("_wf").alias("f_score"),
        score("_wm").alias("m_score"),
    )


# Reference SQL (DuckDB, over a view named ``transactions``) stating the same rows.
_C = COMPLETED_ORDERS_SQL

CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, COUNT(*) AS orders, CAST(SUM(quantity) AS BIGINT) AS units, {exact_sum_sql('net_revenue')} AS revenue,
  {mean_to_cents_sql('net_revenue')} AS avg_order_value, MIN(order_timestamp) AS first_order_at,
  MAX(order_timestamp) AS last_order_at
FROM ({_C}) GROUP BY customer_id"""

TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, revenue, orders,
  CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, customer_id ASC) AS INTEGER) AS position
FROM ({CUSTOMER_SUMMARY_SQL}) WHERE customer_id IS NOT NULL
ORDER BY revenue DESC NULLS LAST, customer_id ASC LIMIT 10"""

CUSTOMER_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, order_month FROM ({_C})
           WHERE customer_id IS NOT NULL AND order_month IS NOT NULL),
c AS (SELECT customer_id, MIN(order_month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
  CAST((CAST(substr(a.order_month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.order_month, 6, 2) AS INTEGER))
     - (CAST(substr(c.cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(c.cohort_month, 6, 2) AS INTEGER))
     AS INTEGER) AS months_since,
  COUNT(*) AS active_customers, ANY_VALUE(s.cohort_size) AS cohort_size
FROM a JOIN c USING (customer_id) JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2"""

NEW_VS_RETURNING_REVENUE_SQL = f"""
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
             ORDER BY order_timestamp, order_id, ingested_at, TRY_CAST(net_revenue AS DECIMAL(18,2)) NULLS FIRST) AS rn
           FROM ({_C}) WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL)
SELECT order_month, COUNT(*) FILTER (WHERE rn = 1) AS new_customers,
  COALESCE(CAST(SUM({cents_sql('net_revenue')}) FILTER (WHERE rn = 1) AS DOUBLE), 0.0) AS new_revenue,
  COALESCE(CAST(SUM({cents_sql('net_revenue')}) FILTER (WHERE rn > 1) AS DOUBLE), 0.0) AS returning_revenue
FROM r GROUP BY order_month"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH p AS (
  SELECT customer_id,
    CAST(DATE '2026-01-01' - CAST(timezone('UTC', MAX(order_timestamp)) AS DATE) AS INTEGER) AS recency_days,
    COUNT(*) AS frequency,
    COALESCE(SUM({cents_sql('net_revenue')}), 0) AS m
  FROM ({_C}) WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY customer_id)
SELECT customer_id, recency_days, frequency, CAST(m AS DOUBLE) AS monetary,
  CAST(1 + FLOOR(5 * ((RANK() OVER (ORDER BY recency_days DESC)) - 1) / (SELECT COUNT(*) FROM p)) AS INTEGER) AS r_score,
  CAST(1 + FLOOR(5 * ((RANK() OVER (ORDER BY frequency ASC)) - 1) / (SELECT COUNT(*) FROM p)) AS INTEGER) AS f_score,
  CAST(1 + FLOOR(5 * ((RANK() OVER (ORDER BY m ASC)) - 1) / (SELECT COUNT(*) FROM p)) AS INTEGER) AS m_score
FROM p"""
