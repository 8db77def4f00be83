"""Cents rounding equals half-up rounding of the shortest decimal text, checked on random products."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from orderlake.functions.money import exact_sum, r2, to_cents


def shortest_half_up(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_r2_matches_shortest_text_rounding(spark):
    rnd = random.Random(11)
    rows = [
        (rnd.randint(1, 500000) / 100, rnd.choice([1, 2, 3, 7, 20, 399]), rnd.choice([0.0, 0.05, 0.15, 0.25, 1.5, -0.05]))
        for _ in range(20000)
    ] + [(8.54, 1, 0.25), (2.675, 1, 0.0), (40.70, 1, 0.05), (8.10, 1, 0.15)]
    df = spark.createDataFrame(rows, "p double, q int, d double")
    gross = r2(F.col("p") * F.col("q"))
    for r in df.select("p", "q", "d", gross.alias("g"), r2(gross * F.col("d")).alias("disc")).collect():
        g = shortest_half_up(r["p"] * r["q"])
        assert r["g"] == g and r["disc"] == shortest_half_up(g * r["d"])


def test_cents_sum_is_exact_and_skips_non_finite(spark):
    values = [0.1, 0.2, 0.3, 1e9 + 0.01, -5.55, None, float("nan"), float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(exact_sum(F.col("x")).alias("s"), F.count(to_cents(F.col("x"))).alias("n")).first()
    finite = [v for v in values if v is not None and v == v and abs(v) != float("inf")]
    assert got["s"] == float(sum(Decimal(repr(v)) for v in finite)) and got["n"] == len(finite)
