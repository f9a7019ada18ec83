"""Unit conversions, rates and date arithmetic shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_HOUR = 60.0


def minutes_to_hours(minutes_col: str = "hours_played") -> Column:
    """Convert playtime to hours. Despite its name, ``reviews_l.hours_played`` holds minutes."""
    return F.col(minutes_col) / MINUTES_PER_HOUR


def recommendation_rate() -> Column:
    """Return an aggregate for the fraction of rows where ``recommended`` is true."""
    return F.try_divide(F.count_if("recommended"), F.count("*"))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def recommendation_counts() -> list[Column]:
    """Return the additive aggregates ``reviews_cnt`` and ``positive_cnt``."""
    return [
        F.count("*").alias("reviews_cnt"),
        F.count_if("recommended").alias("positive_cnt"),
    ]


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Compute the lower bound of the Wilson score interval, without continuity correction."""
    rate = successes / trials
    margin = z * F.sqrt((rate * (1 - rate) + z * z / (4 * trials)) / trials)
    return (rate + z * z / (2 * trials) - margin) / (1 + z * z / trials)
