"""Exact item co-occurrence counts, such as the number of users who own both of two games.

This is the product of a sparse matrix and its transpose. A self-join would shuffle one row per
pair per basket. Instead, items are hash-partitioned into blocks, which splits each basket into
chunks, and each pair of blocks forms a tile of bounded work. With T tiles, a chunk is replicated
at most about sqrt(2T) times. Each task counts one tile with NumPy and returns only qualifying
pairs. Three kinds of skew are handled separately, without changing the result:

* Very frequent items are salted across several blocks, and Spark sums the partial counts.
* Identical baskets are deduplicated before pair expansion and weighted by their number of copies.
* The ``min_shared - 1`` largest baskets are never expanded. They cannot make a pair qualify on
  their own, so membership is stored in per-item flags and added to the pairs found elsewhere.
"""

from __future__ import annotations

import math
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolake.operators.block_counts import (
    FLAG_BITS,
    NUMBER_SHIFT,
    SIZE_BITS,
    TileCounter,
)
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.ordered import number_rows
from ludolake.operators.rows import top_per_group
from ludolake.session import shuffle_partitions

# Target number of pair occurrences processed per task.
TILE_WORK = 8_000_000


def _decode_size(code_col: str) -> Column:
    return F.shiftright(code_col, FLAG_BITS).bitwiseAND(2**SIZE_BITS - 1)


def _decode_flags(code_col: str) -> Column:
    return F.col(code_col).bitwiseAND(2**FLAG_BITS - 1)


def _split_and_deduplicate_baskets(
    members: DataFrame, num_largest: int
) -> tuple[list, DataFrame]:
    """Return the largest baskets' IDs, and the rest deduplicated with ``size`` and ``copies``."""
    # Compare basket contents by an order-independent 128-bit fingerprint.
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in range(2))
    )
    baskets = materialize(
        members.groupBy("basket").agg(
            F.count("*").alias("size"), fingerprint.alias("content")
        )
    )
    largest = [
        row.basket
        for row in baskets.orderBy(F.desc("size"), "basket").take(num_largest)
    ]
    return largest, materialize(
        baskets.filter(~F.col("basket").isin(largest) & (F.col("size") > 1))
        .groupBy("size", "content")
        .agg(F.min("basket").alias("basket"), F.count("*").alias("copies"))
    )


def _encode_items(members: DataFrame, largest: list, min_shared: int) -> DataFrame:
    """Pack each frequent item's rank by name, basket count and flags into one integer."""
    flag = F.coalesce(
        *(
            F.when(F.col("basket") == basket, 2**bit)
            for bit, basket in enumerate(largest)
        ),
        F.lit(0),
    )
    items = (
        members.groupBy("item")
        .agg(F.count("*").alias("size"), F.bit_or(flag).alias("flags"))
        .filter(F.col("size") >= min_shared)
    )
    code = (
        F.shiftleft("number", NUMBER_SHIFT)
        + F.shiftleft("size", FLAG_BITS)
        + F.col("flags")
    )
    in_range = (F.col("size") < 2**SIZE_BITS) & (
        F.col("number") < 2 ** (63 - NUMBER_SHIFT)
    )
    checked = F.when(in_range, code).otherwise(
        F.raise_error("Too many items or baskets to encode")
    )
    return materialize(
        number_rows(items, ["item"], "number").select("item", checked.alias("code"))
    )


def chunks_by_tile(entries: DataFrame, num_blocks: int, split_above: int) -> DataFrame:
    """Group each basket's ``items`` by ``block`` and replicate them to each relevant ``tile``.

    ``entries`` has one row per ``basket`` and item ``code``, with the basket's ``size`` and
    ``copies``. A small basket is shuffled to one partition to find the blocks it spans. A large
    basket stays distributed, and each of its chunks is sent to every tile of that chunk's block.
    """
    salt = F.pmod(F.xxhash64("basket"), F.ceil(_decode_size("code") / split_above))
    is_large = F.col("size") >= num_blocks
    basket_blocks = F.collect_list("block").over(Window.partitionBy("basket", "lane"))
    all_blocks = F.sequence(F.lit(0), F.lit(num_blocks - 1))
    low = F.least("block", "other")
    high = F.greatest("block", "other")
    return (
        entries.withColumn("block", F.pmod(F.xxhash64("code", salt), F.lit(num_blocks)))
        .withColumn("lane", F.when(is_large, F.col("block")))
        .repartition(shuffle_partitions(entries.sparkSession), "basket", "lane")
        .groupBy("basket", "lane", "block", "size", "copies")
        .agg(F.sort_array(F.collect_list("code")).alias("items"))
        .withColumn("others", F.when(~is_large, basket_blocks))
        .withColumn("other", F.explode(F.coalesce("others", all_blocks)))
        .select(
            (F.shiftright(high * (high + 1), 1) + low).cast("int").alias("tile"),
            (low == high).alias("same"),
            "basket",
            "copies",
            "block",
            "items",
        )
    )


def _baskets_by_tile(chunks: DataFrame, num_blocks: int) -> DataFrame:
    """Partition by tile and pair each basket's chunks as ``left`` and ``right``.

    Baskets with no pair in a tile are dropped, so the tile's pair count also bounds its row count.
    """
    sides = F.sort_array(F.collect_list(F.struct("block", "items")))["items"]
    return (
        chunks.repartitionById(num_blocks * (num_blocks + 1) // 2, "tile")
        .groupBy("tile", "same", "basket", "copies")
        .agg(sides.alias("sides"))
        .withColumns(
            {"left": F.element_at("sides", 1), "right": F.element_at("sides", -1)}
        )
        .filter((F.col("same") & (F.size("left") > 1)) | (F.size("sides") == 2))
        .select("same", "copies", "left", "right")
    )


def count_cooccurrences(
    members: DataFrame,
    min_shared: int,
    *,
    best: int | None = None,
    by: Literal["jaccard", "shared"] = "jaccard",
    tile_work: int = TILE_WORK,
) -> DataFrame:
    """Return the item pairs that share at least ``min_shared`` baskets, in both directions.

    ``members`` contains distinct (basket, item) rows and is read several times. The result has
    ``item``, ``other``, ``shared``, both items' basket counts and their ``jaccard`` index.
    If ``best`` is set, only that many pairs are kept per item, with a ``rank`` ordered by the
    ``by`` column descending, then by ``other`` ascending.
    """
    members = members.toDF("basket", "item")
    largest, deduplicated = _split_and_deduplicate_baskets(
        members, min(min_shared - 1, FLAG_BITS)
    )
    total_work, num_entries = (
        n or 1 for n in deduplicated.agg(F.sum(F.pow("size", 2)), F.sum("size")).first()
    )
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(math.sqrt(max(2 * parallelism, total_work / tile_work)))
    # Salt any item that would fill more than a quarter of a block on its own.
    split_above = math.ceil(num_entries / num_blocks / 4)
    counter = TileCounter(min_shared, split_above, best, by)

    codes = _encode_items(members, largest, min_shared)
    encoded = lookup(
        lookup(members, deduplicated.drop("content"), "basket"), codes, "item"
    )
    shared_in_largest = F.bit_count(
        _decode_flags("code").bitwiseAND(_decode_flags("other_code"))
    )
    union_size = F.col("item_baskets") + F.col("other_baskets") - F.col("shared")
    pairs = (
        _baskets_by_tile(chunks_by_tile(encoded, num_blocks, split_above), num_blocks)
        .mapInArrow(counter.count, "code long, other_code long, count long")
        .groupBy("code", "other_code")
        .agg((F.sum("count") + shared_in_largest).alias("shared"))
        .filter(F.col("shared") >= min_shared)
        .withColumns(
            {
                "item_baskets": _decode_size("code"),
                "other_baskets": _decode_size("other_code"),
            }
        )
        .withColumn("jaccard", F.col("shared") / union_size)
    )
    if best is not None:
        pairs = top_per_group(pairs, ["code"], [F.desc(by), "other_code"], best, "rank")
    decoded = lookup(
        lookup(pairs, codes, "code"), codes.toDF("other", "other_code"), "other_code"
    )
    return decoded.drop("code", "other_code")
