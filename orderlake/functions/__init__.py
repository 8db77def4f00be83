"""Column expressions shared by the operators: money, time and text rules."""

from orderlake.functions.money import exact_sum, from_cents, mean_to_cents, nan_to_null, r2, summed_count, to_cents
from orderlake.functions.text import fill_label
from orderlake.functions.time import utc_date, utc_hour, utc_month

__all__ = [
    "exact_sum",
    "fill_label",
    "from_cents",
    "mean_to_cents",
    "nan_to_null",
    "r2",
    "summed_count",
    "to_cents",
    "utc_date",
    "utc_hour",
    "utc_month",
]
