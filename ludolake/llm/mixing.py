"""Mixing sources to target weights by systematic sampling (Madow, 1949).

Within each source, a running sum gives each document an interval as wide as its expected copy
count. All intervals are shifted by one random offset, and a document is sampled once for each
integer in its interval. The implementation uses only DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.identity import (
    document_key,
    deduplicate_by_key,
    uniform,
    unpack_with_overrides,
)
from ludolake.llm.running import group_running_sum
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize

# Takes one row per source, with ``source`` and ``source_size``, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Decimal sums are exact, so the result doesn't depend on partition boundaries.
_DECIMAL_TYPE = "decimal(18, 12)"


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name; unlisted sources are excluded from the mix."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources ordered by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged_df = sources.withColumns(
            {"one": F.lit(1), "unnamed": F.isnull("source")}
        )
        ranked_df = group_running_sum(
            flagged_df, "one", ["unnamed", "source"], "one", "number"
        )
        weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
        weight = F.lit([float(weight) for weight in weights])[weight_index]
        return ranked_df.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """``budget`` is a multiple of the corpus word count; ``max_epochs`` caps passes per source."""

    weighting: Weighting
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``source`` and ``source_size`` with its ``target`` word count.

    Any allocation above a source's cap is redistributed to the others by weight, until no target
    exceeds its cap. If every source is capped, the remaining budget is unused.
    """
    sources = materialize(config.weighting(sources))
    cap = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0))
            * float(config.max_epochs),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))).cast("double"),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        words_per_weight = (
            config.budget * total_words - capped_words
        ) / uncapped_weight
        prev_capped_count = capped_count
    target = F.least(weight * words_per_weight, cap)
    return sources.select("source", "source_size", target.alias("target"))


def _allocate_copies(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``identity``, ``size``, source statistics and number of ``copies``."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_key = document_key("source").alias("identity")
    sizes_df = materialize(
        documents.select(doc_key, "source", word_count.alias("size"))
    )
    sources = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets_df = compute_source_targets(sources, config)

    # Wrap the join key in a struct to make the join null-safe.
    null_safe_key = {"source": F.struct("source")}
    sample_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).cast(
        _DECIMAL_TYPE
    )
    expected_df = lookup(
        sizes_df.withColumns(null_safe_key),
        targets_df.withColumns(null_safe_key),
        "source",
    ).withColumns(
        {"expected": sample_rate, "lot": F.xxhash64("identity", F.lit(config.seed))}
    )
    # Order by size so rounding errors cancel between adjacent documents of similar length.
    cumulative_df = group_running_sum(
        expected_df, "source", ["size", "lot"], "expected", "reached"
    )
    offset = F.floor(uniform(F.col("source"), F.lit(config.seed)), 12).cast(
        _DECIMAL_TYPE
    )
    end = F.col("reached").cast("decimal(30, 12)") + offset
    return cumulative_df.withColumn(
        "copies", (F.floor(end) - F.floor(end - F.col("expected"))).cast("long")
    )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's word count (``size``), ``copies`` and total sampled words (``taken``).

    ``copies`` is the source's ``target / source_size``, rounded up or down. The plan is
    deterministic, and each source is within its longest document's length of its target. Null text
    counts as zero words, null sources form their own group, and sources without words contribute
    nothing. Duplicate rows and rows with a null ID are treated like any other row.
    """
    return _allocate_copies(documents, config).select(
        "identity.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "identity.source",
        "copies",
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each document according to ``plan_mix``, numbering copies from 1 in ``copy_no``.

    Rows with the same ID, source and text are deduplicated to one row, which receives their
    combined copy count. An existing ``copy_no`` column is overwritten.
    """
    copies_df = (
        _allocate_copies(documents, config)
        .groupBy("identity")
        .agg(F.sum("copies").alias("copies"))
    )
    return (
        deduplicate_by_key(documents, identity=document_key("source"))
        .join(copies_df.filter(F.col("copies") > 0), "identity")
        .withColumn("copy_no", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            *unpack_with_overrides(
                F.col("row"), documents.columns, copy_no=F.col("copy_no")
            )
        )
    )
