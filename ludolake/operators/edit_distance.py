"""Exact nearest-neighbour search by edit distance, without a cross join.

Each reference text is split into equal segments. Two edits affect at most two segments, so a text
within two edits contains all the others, shifted by at most the number of inserted or deleted
characters. Both sides are therefore joined on signatures formed by removing two segments, and the
matches are then verified. Each text produces a fixed number of signatures regardless of length.

Many reference texts can share a signature, such as the chapters of a series with a long title.
They differ only in the removed segments, so those are split recursively until no bucket is too
large. Very short texts, common in Chinese, all share the empty signature. They are equidistant
from a probe unless it contains one of their characters, so the lowest-ID text with each character
is used as a representative.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.rows import union_all
from ludolake.session import shuffle_partitions

MAX_EDITS = 2

# More segments keep more of the text in each signature and give fewer false positives, at the
# cost of more signatures.
PARTS = 10
# Up to this bucket size, direct comparison is cheaper than another round of splitting.
MAX_BUCKET = 200
# The same trade-off against per-character lookup, for texts differing in at most two characters.
MAX_TIED_BUCKET = 16

Cut = tuple[int, int, int, int]


def _exact_cuts() -> list[Cut]:
    return [(first, second, 0, 0) for first, second in combinations(range(PARTS), 2)]


def _edited_cuts() -> list[Cut]:
    """List every pair of segments with the length changes that edits could cause in each."""
    one_edit_each = [
        (*segments, *deltas)
        for segments in combinations(range(PARTS), 2)
        for deltas in product((-1, 0, 1), repeat=2)
    ]
    both_in_one = [(i, i + 1, delta, 0) for i in range(PARTS - 1) for delta in (-2, 2)]
    both_in_last = [(PARTS - 2, PARTS - 1, 0, delta) for delta in (-2, 2)]
    return one_edit_each + both_in_one + both_in_last


def _refine_by_cuts(df: DataFrame, cuts: list[Cut]) -> DataFrame:
    """For each cut, hash the kept segments into ``_bucket`` and leave the others in ``_rest``."""
    text = F.col("_rest")
    first, second, first_delta, second_delta = (F.col("_cut")[i] for i in range(4))
    reference_length = F.col("_length") - first_delta - second_delta

    def slice_segments(start_segment, end_segment, offset, length_delta=0) -> Column:
        start, end = (
            (reference_length * i / PARTS).cast("int")
            for i in (start_segment, end_segment)
        )
        return F.substring(text, start + offset + 1, end - start + length_delta)

    signature = [
        slice_segments(0, first, 0),
        slice_segments(first + 1, second, first_delta),
        slice_segments(second + 1, PARTS, first_delta + second_delta),
    ]
    bucket = F.xxhash64("_bucket", reference_length, first, second, *signature)
    remainder = F.concat(
        slice_segments(first, first + 1, 0, first_delta),
        slice_segments(second, second + 1, first_delta, second_delta),
    )
    all_cuts = F.expr(f"array({', '.join(f'array{cut}' for cut in cuts)})")
    return (
        df.withColumn("_length", F.length(text))
        .repartition(shuffle_partitions(df.sparkSession))
        .withColumn("_cut", F.explode(all_cuts))
        .withColumns({"_bucket": bucket, "_rest": remainder})
        .select(df.columns)
    )


def _refine_by_characters(
    df: DataFrame, first_text: Column, second_text: Column
) -> DataFrame:
    """Refine ``_bucket`` by each pair of characters, either of which may be a wildcard."""

    def explode_characters(text: Column) -> Column:
        return F.explode(
            F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(.?)")))
        )

    exploded = df.withColumn("_first", explode_characters(first_text))
    exploded = exploded.withColumn("_second", explode_characters(second_text))
    bucket = F.xxhash64("_bucket", "_first", F.length("_first"), "_second")
    return exploded.withColumn("_bucket", bucket).select(df.columns).drop("_rest")


def _select_representatives(probes: DataFrame, references: DataFrame) -> DataFrame:
    """Match probes to the lowest-ID text per pattern, for remainders of up to two characters."""
    remainder = F.col("_rest")
    representatives = (
        _refine_by_characters(
            references, F.substring(remainder, 1, 1), F.substring(remainder, 2, 1)
        )
        .groupBy("_bucket")
        .agg(F.min(F.struct("id", "text")).alias("first"))
        .select("_bucket", "first.*")
    )
    return lookup(
        _refine_by_characters(probes.distinct(), remainder, remainder),
        representatives,
        "_bucket",
    ).drop("_bucket")


def _candidates(probes: DataFrame, references: DataFrame, max_bucket: int) -> DataFrame:
    probes, references = _refine_by_cuts(probes, _edited_cuts()), _refine_by_cuts(
        references, _exact_cuts()
    )
    is_divisible = F.col("divisible")
    oversized_buckets = materialize(
        references.groupBy(
            "_bucket", (F.length("_rest") > MAX_EDITS).alias("divisible")
        )
        .count()
        .filter(
            F.col("count") > F.when(is_divisible, max_bucket).otherwise(MAX_TIED_BUCKET)
        )
    )
    refined_matches = []
    for (can_split,) in oversized_buckets.select(is_divisible).distinct().collect():
        buckets = oversized_buckets.filter(is_divisible == can_split)
        subsets = [
            materialize(lookup(df, buckets, "_bucket", "semi"))
            for df in (probes, references)
        ]
        refined_matches.append(
            _candidates(*subsets, max_bucket)
            if can_split
            else _select_representatives(*subsets)
        )
    if refined_matches:
        references = lookup(references, oversized_buckets, "_bucket", "left_anti")
    # Force a sort-merge join: Spark estimates sizes before the explode and would broadcast.
    direct_matches = probes.drop("_rest").join(
        references.drop("_rest").hint("merge"), "_bucket"
    )
    return union_all([direct_matches.drop("_bucket"), *refined_matches])


def candidates(
    probes: DataFrame, references: DataFrame, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return candidate (``probe``, ``text``, ``id``) rows that include each probe's best match."""
    probes, references = (
        df.withColumns({"_rest": df[0], "_bucket": F.lit(0)})
        for df in (probes.toDF("probe"), references.toDF("text", "id"))
    )
    return _candidates(probes, references, max_bucket)


def nearest_within_two_edits(
    probes: DataFrame, references: DataFrame, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return each ``probe`` with its nearest text's ``distance`` and ``id`` (lowest ID on ties).

    ``probes`` has one text column, and ``references`` has a text and its ID. Both are read several
    times. Probes with no match within Levenshtein distance 2 are omitted.
    """
    return (
        candidates(probes, references, max_bucket)
        .withColumn("distance", F.levenshtein("probe", "text", MAX_EDITS))
        .filter(F.col("distance") >= 0)
        .groupBy("probe")
        .agg(F.min(F.struct("distance", "id")).alias("best"))
        .select("probe", "best.*")
    )
