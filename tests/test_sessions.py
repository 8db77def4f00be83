"""Visits: events exactly at the gap, over midnight, and against reference SQL."""

import datetime as dt

import pytest

from orderlake.operators.sessions import EVENT_SESSIONS_SQL, event_sessions
from orderlake.plans import queries
from orderlake.schema import EVENT_SCHEMA
from tests.compare import assert_same, duck

NIGHT = dt.datetime(2025, 3, 1, 23, 40, tzinfo=dt.timezone.utc)


def test_gap_midnight_repeats_and_nulls(spark):
    at = [dt.timedelta(minutes=m) for m in (0, 30, 60)] + [dt.timedelta(minutes=90, microseconds=1), dt.timedelta(minutes=100)]
    kinds = ["view", "purchase", None, "view", "Purchase"]
    rows = [(i, NIGHT + t, 1, k, 1.0, None) for i, (t, k) in enumerate(zip(at, kinds))]
    rows += [rows[0], (9, NIGHT, 1, "view", 1.0, None), (10, None, 1, "view", 1.0, None), (11, NIGHT, None, "view", 1.0, None), (12, NIGHT, 2, "purchase", None, None)]
    found = event_sessions(spark.createDataFrame(rows, EVENT_SCHEMA)).selectExpr("user_id", "unix_micros(session_start) s", "unix_micros(session_end) e", "events", "purchases")
    start = int(NIGHT.timestamp() * 10**6)
    minute = 60 * 10**6
    assert sorted(map(tuple, found.collect())) == [
        (1, start, start + 60 * minute, 4, 1), (1, start + 90 * minute + 1, start + 100 * minute, 2, 0), (2, start, start, 1, 1),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_visits_equal_reference_sql(spark, data_root, scale):
    assert_same(queries.event_sessions(spark, f"{data_root}/{scale}"), duck(f"{data_root}/{scale}"), EVENT_SESSIONS_SQL)
