"""Helpers for the time-based split between training and holdout data."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, to_date

DEFAULT_CUTOFF = date(2024, 1, 1)


def is_before(column: str, cutoff: date) -> Column:
    return to_date(column) < lit(cutoff)


def recency_weight(column: str, cutoff: date, half_life_days: float) -> Column:
    """Return a decay weight that is 1 at the cutoff and halves every ``half_life_days`` earlier."""
    return F.pow(0.5, datediff(lit(cutoff), to_date(column)) / half_life_days)
