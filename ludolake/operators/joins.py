"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludolake.operators.lineage import materialize

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
_BITMAP_WORDS = 2**19


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension with few rows per key.

    Spark broadcasts the dimension if it is small enough, and otherwise splits skewed fact
    partitions across tasks. Splitting requires that both sides come directly from a shuffle and
    that nothing downstream relies on the join's partitioning. Neither holds next to an aggregation
    on the same key. Adding the key's hash to the join keys satisfies both conditions.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*join_keys)
    return (
        facts.withColumn("_key_hash", key_hash)
        .join(
            dimension.withColumn("_key_hash", key_hash), [*join_keys, "_key_hash"], how
        )
        .drop("_key_hash")
    )


class KeyBitmapFilter:
    """Splits rows by key without a shuffle, using a fixed-size bitmap.

    Like a Bloom filter, it matches every given key plus a few false positives from hash
    collisions. Rows with equal keys always get the same result, in any table.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        self._word = F.pmod(
            F.shiftright(F.xxhash64(key), 6), F.lit(_BITMAP_WORDS)
        ).alias("_word")
        self._bit = F.pmod(F.xxhash64(key), F.lit(64)).cast("int")
        bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), self._bit))
        self._bitmap = materialize(keys_df.groupBy(self._word).agg(bits.alias("_bits")))

    def caught(self, df: DataFrame) -> DataFrame:
        return self._side(df, 1)

    def others(self, df: DataFrame) -> DataFrame:
        return self._side(df, 0)

    def _side(self, df: DataFrame, bit: int) -> DataFrame:
        joined = df.select("*", self._word).join(
            F.broadcast(self._bitmap), "_word", "left"
        )
        return joined.filter(F.getbit(F.zeroifnull("_bits"), self._bit) == bit).select(
            df.columns
        )


def forward_fill(
    days: DataFrame, changes: DataFrame, key: str, date_col: str, valid_from_col: str
) -> DataFrame:
    """Enrich each row of ``days`` with its key's latest change on or before that date.

    Both inputs must have at most one row per key and date, so the number of dates bounds the
    per-key sort, even for hot keys. Rows before a key's first change get nulls.
    """
    change_columns = [column for column in changes.columns if column != key]
    timeline = days.unionByName(
        changes.select(
            key,
            F.col(valid_from_col).alias(date_col),
            F.struct(*change_columns).alias("_change"),
        ),
        allowMissingColumns=True,
    )
    is_day_row = F.col("_change").isNull()
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, is_day_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_latest", F.last("_change", ignorenulls=True).over(running_window)
        )
        .filter(is_day_row)
        .select(*days.columns, "_latest.*")
    )


def as_of_join(
    facts: DataFrame, changes: DataFrame, key: str, date_col: str, valid_from_col: str
) -> DataFrame:
    """Apply ``forward_fill`` to facts that may have multiple rows per key and date."""
    daily_state = forward_fill(
        facts.select(key, date_col).distinct(), changes, key, date_col, valid_from_col
    )
    return lookup(facts, daily_state, [key, date_col], "left")
