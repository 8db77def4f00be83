"""Work spread so that no task grows with the table: joins with one row per key, and grouping of whole rows.

In a join, a few keys may hold most of the rows.

A shuffled join sends all rows of a key to one task. The per-key table is
usually small, so it is counted first and broadcast if it has few rows. A
larger one is joined on the key plus a salt: the rows of a key are dealt over
``copies`` tasks, each of which gets its own copy of the key's one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from orderlake.session import materialize

BROADCAST_ROWS = 200_000
ROWS_PER_TASK = 500_000
BITMAP_BITS = 32_768  # the size of the bitmaps that Spark's bitmap functions build
BITS_PER_KEY = 16


def equal_rows_together(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` dealt over tasks of about ``rows_per_task`` rows, with equal rows in the same task.

    Grouping whole rows keeps nearly all of them in memory, so without this a
    task's memory grows with the files it reads. A table that fits one task is
    left as it is. Rows are dealt by all columns but floating-point ones, where
    equal numbers can differ in their bits.
    """
    tasks = -(-rows.count() // rows_per_task)
    exact = [f.name for f in rows.schema.fields if not isinstance(f.dataType, (DoubleType, FloatType))]
    return rows.repartition(tasks, *exact) if tasks > 1 and exact else rows


def join_per_key(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
    copies: int = 16,
) -> DataFrame:
    """``rows`` with the other columns of ``per_key``, which has at most one row per value of ``keys``.

    Null keys match null keys. ``how`` is ``inner`` or ``left``. The per-key
    table is computed once, so its size is known before the join is planned.
    """
    table = materialize(per_key)
    names = {k: f"_key_{k}" for k in keys}
    table = table.withColumnsRenamed(names)
    if table.count() <= broadcast_rows:
        table = F.broadcast(table)
    else:
        rows = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(copies)))
        table = table.withColumn("_key_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
        names = {**names, "_salt": "_key_salt"}
    same = F.lit(True)
    for left, right in names.items():
        same = same & F.col(left).eqNullSafe(F.col(right))
    return rows.join(table, same, how).drop("_salt", *names.values())


def part_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may occur in ``keys``, and those whose ``key`` certainly doesn't.

    When a large table meets a list of keys that is long but matches few of its
    rows, only the first part needs the shuffled join. The keys are noted in a
    bitmap by their hash, which takes two bytes for each key to broadcast; about
    one row in sixteen is in the first part without being listed.
    """
    bitmaps = max(1, -(-keys.count() * BITS_PER_KEY // BITMAP_BITS))
    place = F.pmod(F.xxhash64(key), F.lit(bitmaps * BITMAP_BITS))
    noted = keys.select(place.alias("_place")).selectExpr(f"_place div {BITMAP_BITS} AS _bitmap", f"_place % {BITMAP_BITS} AS _bit")
    noted = noted.groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    placed = rows.withColumn("_place", place).withColumn("_bitmap", F.expr(f"_place div {BITMAP_BITS}"))
    byte = F.expr(f"CAST(conv(hex(substring(_bits, CAST(_place % {BITMAP_BITS} div 8 AS INT) + 1, 1)), 16, 10) AS INT)")
    found = F.coalesce(F.getbit(byte, F.expr("CAST(_place % 8 AS INT)")) == 1, F.lit(False))
    marked = placed.join(F.broadcast(noted), "_bitmap", "left").withColumn("_found", found)
    return marked.where("_found").select(*rows.columns), marked.where("NOT _found").select(*rows.columns)
