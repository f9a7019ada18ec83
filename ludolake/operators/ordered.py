"""Running totals and exact quantiles without shuffling a whole table or group to one task.

Rows are split into range partitions of roughly equal size. Each partition is processed
independently and then offset by the subtotals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolake.operators.lineage import materialize
from ludolake.operators.rows import literal_rows

Order = Sequence[Column | str]
Position = Callable[[Column], Column]

RANGE_COLUMN = "_range"


def with_range_id(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition the rows roughly evenly and add the ordered range id as ``RANGE_COLUMN``."""
    # Range boundaries are sampled, so materialize the result to keep them stable across reads.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
    )


def _running_aggregate(
    df: DataFrame,
    order_by: Order,
    aggregate: Column,
    merge: Callable[[object, object], object],
) -> tuple[DataFrame, Column, Column]:
    """Return the rows, the running aggregate per range and the aggregate of preceding ranges."""
    ranged_df = with_range_id(df, order_by)
    subtotals = ranged_df.groupBy(RANGE_COLUMN).agg(aggregate.alias("subtotal"))
    # Safe to collect: there is at most one subtotal per shuffle partition.
    sorted_subtotals = sorted(subtotals.collect())
    prefix_totals = [
        None,
        *accumulate((subtotal for _, subtotal in sorted_subtotals), merge),
    ]
    prefix_df = literal_rows(
        df.sparkSession,
        (
            (range_id, prefix_totals[index])
            for index, (range_id, _) in enumerate(sorted_subtotals)
        ),
        f"{RANGE_COLUMN} int, _carried {dict(subtotals.dtypes)['subtotal']}",
    )
    window = (
        Window.partitionBy(RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged_df.join(F.broadcast(prefix_df), RANGE_COLUMN),
        aggregate.over(window),
        F.col("_carried"),
    )


def running_sum(
    df: DataFrame, order_by: Order, value: Column | str, output_col: str
) -> DataFrame:
    """Add the running sum of a non-null value. ``order_by`` must define a total order."""
    ranged_df, local_sum, prefix_sum = _running_aggregate(
        df, order_by, F.sum(value), add
    )
    return ranged_df.select(
        *df.columns, (local_sum + F.coalesce(prefix_sum, F.lit(0))).alias(output_col)
    )


def running_max(
    df: DataFrame, order_by: Order, value: Column | str, output_col: str
) -> DataFrame:
    """Add the running maximum of a non-null value. ``order_by`` must define a total order."""
    ranged_df, local_max, prefix_max = _running_aggregate(
        df, order_by, F.max(value), max
    )
    return ranged_df.select(
        *df.columns, F.greatest(local_max, prefix_max).alias(output_col)
    )


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must define a total order."""
    return running_sum(df, order_by, F.lit(1), output_col)


def percentile_position(percent: int) -> Position:
    """Return a function that maps a group size to the percentile's nearest-rank position."""
    return lambda size: F.greatest(F.ceil(size * percent / 100), F.lit(1))


# The two middle positions, which are equal for an odd count.
MEDIAN_POSITIONS: dict[str, Position] = {
    "lower_middle": lambda size: F.shiftright(size + 1, 1),
    "upper_middle": lambda size: F.shiftright(size, 1) + 1,
}


def median_from_positions() -> Column:
    """Compute the median from the ``MEDIAN_POSITIONS`` columns of ``order_statistics``."""
    return (F.col("lower_middle") + F.col("upper_middle")) / 2


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    positions: Mapping[str, Position],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each group's ``size`` and its exact values at the given positions in ascending order.

    Each position is 1-based and is a function of the group size. The columns in ``sum_cols`` are
    also summed per group. Keys and values must not be null.
    """
    sum_exprs = [F.sum(column).alias(column) for column in sum_cols]
    histogram = df.groupBy(*keys, value.alias("value")).agg(
        F.count("*").alias("count"), *sum_exprs
    )
    ranged_df = with_range_id(histogram, [*keys, "value"])

    group_window = Window.partitionBy(*keys)
    offsets = (
        ranged_df.groupBy(*keys, RANGE_COLUMN)
        .agg(F.sum("count").alias("count"))
        .select(
            *keys,
            RANGE_COLUMN,
            (
                F.sum("count").over(group_window.orderBy(RANGE_COLUMN)) - F.col("count")
            ).alias("offset"),
            F.sum("count").over(group_window).alias("size"),
        )
    )
    range_window = Window.partitionBy(*keys, RANGE_COLUMN).orderBy("value")
    statistic_exprs = [
        F.min(
            F.when(F.col("reached") >= position(F.col("size")), F.col("value"))
        ).alias(name)
        for name, position in positions.items()
    ]
    return (
        ranged_df.join(offsets, [*keys, RANGE_COLUMN])
        .withColumn("reached", F.col("offset") + F.sum("count").over(range_window))
        .groupBy(*keys)
        .agg(F.sum("count").alias("size"), *statistic_exprs, *sum_exprs)
    )
