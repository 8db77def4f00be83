"""Visits: runs of one user's events without a long pause."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP = dt.timedelta(minutes=30)


def event_sessions(events: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """One row per visit of a user, with its first and last event and how many events and purchases it has.

    A visit ends when the next event comes more than ``gap`` later; exactly at
    the gap it still belongs. Events without user or time are passed over, and
    rows that are equal in all columns count once.

    Visits are first found within each day. What a user has left to join over
    midnight is one row per visit and day, at most ``1 day / gap`` of them,
    however many events there are, so a very busy user fills no task.
    """
    rows = events.where("user_id IS NOT NULL AND ts IS NOT NULL").distinct()
    pause = gap // dt.timedelta(microseconds=1)
    purchase = (F.col("event_type") == "purchase").cast("long")
    day = F.floor(F.unix_micros("ts") / 86_400_000_000)
    parts = rows.groupBy("user_id", day.alias("day"), F.session_window("ts", f"{pause} microseconds")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"), F.coalesce(F.sum(purchase), F.lit(0)).alias("bought")
    )
    by_time = Window.partitionBy("user_id").orderBy("first")
    starts = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time)) > pause
    parts = parts.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int")).withColumn("visit", F.sum("starts").over(by_time))
    visits = parts.groupBy("user_id", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("events"), F.sum("bought").alias("purchases")
    )
    return visits.drop("visit")


# Reference SQL (DuckDB, over a view named ``events``).
EVENT_SESSIONS_SQL = """
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS events, COUNT(*) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY ts) AS visit
      FROM (SELECT *, CASE WHEN ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
            FROM (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)))
GROUP BY user_id, visit"""
