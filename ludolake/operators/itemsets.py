"""Apriori-style mining of frequent item pairs and triples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.operators.cooccurrence import count_cooccurrences
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.rows import explode_non_null
from ludolake.session import shuffle_partitions


def frequent_pairs_and_triples(members: DataFrame, min_support: int) -> DataFrame:
    """Return all itemsets of size two or three that occur in at least ``min_support`` baskets.

    ``members`` contains distinct (basket, item) rows. The result has the sorted ``items``, the
    itemset's support count in ``baskets``, and each item's support count in ``item_baskets``.
    """
    members = members.toDF("basket", "item")
    frequent_items = materialize(
        members.groupBy("item").count().filter(F.col("count") >= min_support)
    )
    members = materialize(
        lookup(members, frequent_items, "item", "left_semi").select("basket", "item")
    )
    pairs = materialize(
        count_cooccurrences(members, min_support).filter(F.col("item") < F.col("other"))
    )

    triples = _count_triples(members, pairs).filter(F.col("count") >= min_support)
    for item_col in "abc":
        triples = lookup(
            triples, frequent_items.toDF(item_col, f"{item_col}_baskets"), item_col
        )
    return pairs.select(
        F.array("item", "other").alias("items"),
        F.col("shared").alias("baskets"),
        F.array("item_baskets", "other_baskets").alias("item_baskets"),
    ).union(
        triples.select(
            F.array("a", "b", "c"),
            "count",
            F.array("a_baskets", "b_baskets", "c_baskets"),
        )
    )


def _count_triples(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the triples whose three pairs are all frequent, since no other triple can be frequent.

    Each basket is filtered to the items in frequent pairs and intersected with each item's list of
    frequent partners, so other combinations are never generated. Baskets that are identical after
    filtering are deduplicated and processed once.
    """
    partners = pairs.groupBy("item").agg(F.collect_list("other").alias("partners"))
    paired_items = pairs.select(
        F.explode(F.array("item", "other")).alias("item")
    ).distinct()
    prefixes = (
        lookup(members, paired_items, "item", "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("candidates"))
        .groupBy("candidates")
        .count()
        .repartition(shuffle_partitions(members.sparkSession))
    )
    prefix_cols: list[str] = []
    for item_col in "ab":
        extendable = prefixes.filter(F.size("candidates") >= 3 - len(prefix_cols))
        extended = explode_non_null(
            extendable, "candidates", item_col, *extendable.columns
        )
        prefix_cols.append(item_col)
        prefixes = lookup(
            extended, partners.toDF(item_col, "partners"), item_col
        ).select(
            *prefix_cols,
            "count",
            F.array_intersect("candidates", "partners").alias("candidates"),
        )
    triples = explode_non_null(prefixes, "candidates", "c", *prefix_cols, "count")
    return triples.groupBy("a", "b", "c").agg(F.sum("count").alias("count"))
