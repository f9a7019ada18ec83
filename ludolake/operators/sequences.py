"""Operators on event sequences that avoid sorting all rows of a key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludolake.operators.joins import lookup
from ludolake.operators.ordered import RANGE_COLUMN, with_range_id


def pair_with_next(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return each row's value as ``current`` and the next value for its key as ``following``.

    A key with many rows spans several range partitions, and only their boundary rows are matched
    across partitions. ``following`` is null for the last row of each key.
    """
    ranged_df = with_range_id(df, [key, *order_by])
    range_window = Window.partitionBy(key, RANGE_COLUMN).orderBy(*order_by)
    first_value = F.min_by(value_col, F.struct(*order_by))
    boundary_values = (
        ranged_df.groupBy(key, RANGE_COLUMN)
        .agg(
            F.lead(first_value)
            .over(Window.partitionBy(key).orderBy(RANGE_COLUMN))
            .alias("_after_seam")
        )
        .filter(F.col("_after_seam").isNotNull())
    )
    return ranged_df.join(boundary_values, [key, RANGE_COLUMN], "left").select(
        F.col(value_col).alias("current"),
        F.coalesce(F.lead(value_col).over(range_window), "_after_seam").alias(
            "following"
        ),
    )


def with_session_start(
    events: DataFrame, key: str, time_col: str, gap: int, output_col: str
) -> DataFrame:
    """Add each event's session start time. Inactivity of ``gap`` or more starts a new session.

    Events in the same time bucket of width ``gap`` always share a session, so only the buckets
    are sorted. The number of buckets per key is bounded by the time span of the data.
    """
    bucketed_df = events.withColumn("_slot", F.floor(F.col(time_col) / gap))
    window = Window.partitionBy(key).orderBy("_slot")
    is_same_session = F.col("first") - F.lag("last").over(window) < gap
    session_starts = (
        bucketed_df.groupBy(key, "_slot")
        .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
        .withColumn("opens", F.when(is_same_session, None).otherwise(F.col("first")))
        .select(key, "_slot", F.max("opens").over(window).alias(output_col))
    )
    return lookup(bucketed_df, session_starts, [key, "_slot"]).drop("_slot")


def build_validity_intervals(
    daily_df: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Collapse daily observations (one per key and day) into SCD Type 2 validity intervals.

    Returns one row per run of an unchanged value, with the key, ``valid_from``, the exclusive
    ``valid_to`` (null for the last interval), the value and ``observed_days``.
    """
    date_window = Window.partitionBy(key).orderBy(date_col)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = daily_df.withColumns(
        {
            "position": F.row_number().over(date_window),
            "end": F.count("*").over(full_window) + 1,
            "unchanged": F.col(value_col).eqNullSafe(
                F.lag(value_col).over(date_window)
            ),
        }
    ).filter(~F.col("unchanged"))
    next_position = F.coalesce(F.lead("position").over(date_window), "end")
    return changes.select(
        key,
        F.col(date_col).alias("valid_from"),
        F.lead(date_col).over(date_window).alias("valid_to"),
        value_col,
        (next_position - F.col("position")).alias("observed_days"),
    )
