"""Running aggregates within groups that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolake.operators.ordered import RANGE_COLUMN, with_range_id


def _add_partial_aggregates(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    agg_fn: Callable[[str], Column],
    value_col: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``_here`` (running aggregate within the range) and ``_before`` (over preceding ranges).

    Rows are split into ordered ranges of equal size, so a large group spreads over many tasks. Only
    a group's per-range subtotals are shuffled to a single task. Null is treated as a regular key.
    """
    ranged_df = with_range_id(df, [group_col, *order_cols]).withColumn(
        "_group", F.struct(group_col)
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy(RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        ranged_df.groupBy("_group", RANGE_COLUMN)
        .agg(agg_fn(value_col).alias("subtotal"))
        .select(
            "_group",
            RANGE_COLUMN,
            agg_fn("subtotal").over(preceding_window).alias("_before"),
        )
    )
    range_window = Window.partitionBy("_group", RANGE_COLUMN).orderBy(*order_cols)
    frame_end = Window.currentRow if inclusive else -1
    running_agg = agg_fn(value_col).over(
        range_window.rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return ranged_df.withColumn("_here", running_agg).join(
        prefix_aggs, ["_group", RANGE_COLUMN]
    )


def group_running_sum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of a non-null column within each group, including the current row."""
    total = F.col("_here") + F.coalesce("_before", F.lit(0))
    return _add_partial_aggregates(df, group_col, order_cols, F.sum, value_col).select(
        *df.columns, total.alias(output_col)
    )


def group_running_max(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add the running maximum per group, ignoring nulls; ``inclusive`` includes the current row."""
    partial_aggs = _add_partial_aggregates(
        df, group_col, order_cols, F.max, value_col, inclusive
    )
    return partial_aggs.select(
        *df.columns, F.greatest("_here", "_before").alias(output_col)
    )
