"""Money arithmetic.

Amounts stay doubles rounded to cents per row. Spark's ``round`` rounds the
shortest decimal rendering of a double half up, which is the rounding the
order data model defines (8.54 x 0.25 gives 2.14, 2.675 gives 2.68).

Sums are exact: every amount is already rounded to cents, so it is carried
as a whole number of cents in a ``long`` and summed as integers, which does
not depend on the order in which rows meet in a shuffle. The total is turned
back into a double once, which gives the same double as an exact decimal sum.
Integer sums keep the aggregation buffer a primitive (a ``DECIMAL(28, 2)``
buffer is an object and about 2.5 times slower). NaN, infinities and null are
skipped; a total beyond the long range raises an error under ANSI mode rather
than produce a wrong number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def r2(c: Column) -> Column:
    """Round half up to cents on the shortest decimal rendering of the double."""
    return F.round(c, 2)


def nan_to_null(c: Column) -> Column:
    """The value, or null when it is NaN."""
    return F.when(~F.isnan(c), c)


def to_cents(c: Column) -> Column:
    """Whole cents of an amount already rounded to cents, as a long; null for null, NaN or infinity.

    ``x * 100`` lies within a rounding error of an integer, so ``rint`` recovers it exactly.
    """
    finite = F.when(F.abs(c) < F.lit(float("inf")), c)
    return F.rint(finite * F.lit(100.0)).cast("long")


def from_cents(c: Column) -> Column:
    """A whole number of cents as a double amount."""
    return c.cast("double") / F.lit(100.0)


def exact_sum(c: Column) -> Column:
    """Order-independent sum of a cents column as a double; null, NaN and infinities skipped."""
    return from_cents(F.sum(to_cents(c)))


def summed_count(c: Column) -> Column:
    """How many values ``exact_sum`` adds: the finite, non-null ones."""
    return F.count(to_cents(c))


def mean_to_cents(total: Column, n: Column) -> Column:
    """``total / n`` rounded half up to cents, null when ``n`` is 0."""
    return F.round(F.try_divide(total, n), 2)


# The same rules in DuckDB SQL, used by the reference queries the tests compare against.
# DuckDB's ROUND on a double differs from Spark's, so r2 rounds the shortest decimal text.
# NaN is recognised by its text: DuckDB can fold isnan() to false from Parquet statistics.


def r2_sql(x: str) -> str:
    return (
        f"(CASE WHEN lower(CAST({x} AS VARCHAR)) IN ('nan', 'inf', '-inf', 'infinity', '-infinity') THEN {x} "
        f"ELSE CAST(ROUND(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END)"
    )


def cents_sql(x: str) -> str:
    return f"TRY_CAST({x} AS DECIMAL(18,2))"


def exact_sum_sql(x: str) -> str:
    return f"CAST(SUM({cents_sql(x)}) AS DOUBLE)"


def summed_count_sql(x: str) -> str:
    return f"COUNT(TRY_CAST({x} AS DECIMAL(18,2)))"


def mean_to_cents_sql(x: str) -> str:
    return r2_sql(f"({exact_sum_sql(x)} / NULLIF({summed_count_sql(x)}, 0))")
