"""Text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_label(c: Column, label: str) -> Column:
    """``label`` when the text is null or exactly empty; anything else, blanks included, is kept."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit(label)).otherwise(c)
