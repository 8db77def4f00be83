"""The dated status history of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_status_history(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per order and period of unchanged status, from feed rows and late status changes.

    Feed rows count from their arrival until the order's first status change;
    from then on only changes count. At one instant the change with the largest
    id wins, or else the greatest status of the feed. Changes of orders that the
    feed doesn't hold are ignored. The current period has no ``valid_to``.
    """
    fed = raw.where("order_id is not null").select(
        "order_id", F.col("ingested_at").alias("at"), F.lit(None).cast("long").alias("update_id"), F.col("order_status").alias("status")
    )
    changed = updates.where("order_id is not null and new_status is not null").select(
        "order_id", F.col("updated_at").alias("at"), "update_id", F.col("new_status").alias("status")
    )
    reports = fed.withColumn("late", F.lit(False)).unionByName(changed.withColumn("late", F.lit(True)))
    reports = reports.groupBy("order_id", "at", "late").agg(F.max(F.struct("update_id", "status")).getField("status").alias("status"))

    order = Window.partitionBy("order_id")
    first_change = F.min(F.when(F.col("late"), F.col("at"))).over(order)
    known = F.bool_or(~F.col("late")).over(order)
    reports = reports.withColumns({"first_change": first_change, "known": known})
    counted = reports.where("known and status is not null and (late or first_change is null or at < first_change)")
    in_time = order.orderBy("at")
    periods = counted.withColumn("before", F.lag("status").over(in_time)).where("before is null or before <> status")
    periods = periods.withColumn("valid_to", F.lead("at").over(in_time))
    return periods.select("order_id", "status", F.col("at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


ORDER_STATUS_HISTORY_SQL = """
WITH u AS (SELECT order_id, updated_at AS t, arg_max(new_status, update_id) AS status FROM status_updates
           WHERE new_status IS NOT NULL AND order_id IN (SELECT order_id FROM transactions WHERE order_id IS NOT NULL)
           GROUP BY order_id, updated_at),
f AS (SELECT order_id, ingested_at AS t, MAX(order_status) AS status FROM transactions x
      WHERE order_id IS NOT NULL AND order_status IS NOT NULL
      GROUP BY order_id, ingested_at),
r AS (SELECT * FROM u UNION ALL
      SELECT f.* FROM f LEFT JOIN (SELECT order_id, MIN(t) AS t0 FROM u GROUP BY order_id) m ON m.order_id = f.order_id
      WHERE t0 IS NULL OR f.t < t0),
p AS (SELECT *, LAG(status) OVER (PARTITION BY order_id ORDER BY t) AS prev FROM r),
s AS (SELECT order_id, status, t AS valid_from, LEAD(t) OVER (PARTITION BY order_id ORDER BY t) AS valid_to
      FROM p WHERE prev IS NULL OR prev <> status)
SELECT order_id, status, valid_from, valid_to, valid_to IS NULL AS is_current FROM s"""
