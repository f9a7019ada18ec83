"""Exact distinct counts per tag, where each item has many tags, such as players per genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.ordered import number_rows

_WORD_BITS = 64


def count_members_per_tag(members: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the distinct member ``count`` per ``tag``, omitting tags with no members.

    ``members`` holds (item, member) rows and ``tags``, which is read twice, holds (item, tag)
    rows. A plain join would shuffle each member row once per tag, so an item's tags are encoded
    as bitmasks instead, with up to 64 tags per row.
    """
    members = members.toDF("item", "member")
    tags = tags.toDF("item", "tag")
    tag_index = F.col("number")
    bit_positions = materialize(
        number_rows(tags.select("tag").distinct(), ["tag"], "number").select(
            "tag",
            F.floor(tag_index / _WORD_BITS).alias("word"),
            (tag_index % _WORD_BITS).cast("int").alias("bit"),
        )
    )
    item_bitmasks = (
        lookup(tags, bit_positions, "tag")
        .groupBy("item", "word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    )
    return (
        lookup(members, item_bitmasks, "item")
        .groupBy("member", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))))
        .filter(F.getbit("bits", "bit") == 1)
        .groupBy("word", "bit")
        .count()
        .join(bit_positions, ["word", "bit"])
        .select("tag", "count")
    )
