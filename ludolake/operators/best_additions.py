"""Recommend the top-k items for each basket, excluding the items it already contains.

Scores are the product of two sparse matrices: basket-item and item-item. A popular item links to
most other items, so the full product costs O(baskets * items). Score bounds give the exact top k
without computing that product (Fagin, Lotem and Naor, PODS 2001):

* Each item's adjacency list is truncated to the favourites (the items with the highest total
  incoming weight) and its strongest other links. The next weight is an upper bound on the rest.
* Each basket sums the lists of its items. Candidates whose upper bound cannot reach the top k are
  pruned, and the missing weights of the remaining candidates are looked up.
* Unresolved baskets are retried with longer lists, then fall back to exhaustive scoring in tiles.
  A tile pairs one band (hash partition) of baskets with one block of candidates.

List depth and tiling do not affect the result.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize, materialize_with_total
from ludolake.operators.rows import top_per_group, union_all

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of weights, and of basket-item rows, per task.
TILE_ROWS = 2_000_000
# Number of favourites, and of other items, kept in each adjacency list on each attempt.
DEPTHS = (64, 1_024)

# Size limit for a band's adjacency lists, in tiles. Each band needs its own copy of the lists.
_TILES_PER_BAND = 3
# Floating-point tolerance for bound comparisons.
_MARGIN = 1 - 1e-9


class _ScoreTerms:
    """The baskets in one task and the weights that contribute to their candidate scores."""

    def __init__(self, members: pa.Table, links: pa.Table):
        # Sum in item order so floating-point rounding does not depend on partitioning.
        members = members.sort_by([("basket", "ascending"), ("item", "ascending")])
        self.baskets, sizes = members["basket"].value_counts().flatten()
        link_indices = pc.index_in(members["item"], links["item"]).to_numpy()
        self._own_links = np.split(link_indices, np.cumsum(sizes.to_numpy()))[:-1]

        targets = pc.list_flatten(links["others"])
        self.candidates = targets.unique().sort()
        self.lengths = pc.list_value_length(links["others"]).to_numpy()
        self._ends = np.cumsum(self.lengths)
        self._places = pc.index_in(targets, self.candidates).to_numpy()
        self._weights = pc.list_flatten(links["weights"]).to_numpy()

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each basket's link row indices and its flattened candidate indices and weights."""
        spans = [*map(slice, (self._ends - self.lengths).tolist(), self._ends.tolist())]
        for link_rows in self._own_links:
            slices = [spans[row] for row in link_rows.tolist()]
            indices = np.concatenate(
                [self._places[span] for span in slices], dtype=np.intp
            )
            yield link_rows, indices, np.concatenate(
                [self._weights[span] for span in slices]
            )

    def rows(self, selected: list[np.ndarray], scores: list[np.ndarray]) -> pa.Table:
        """Build result rows from candidate indices. Negative indices and NaN scores become null."""
        indices = np.concatenate(selected)
        return pa.table(
            {
                "basket": self.baskets.take(
                    np.repeat(np.arange(len(selected)), [*map(len, selected)])
                ),
                "item": self.candidates.take(pa.array(indices, mask=indices < 0)),
                "score": pa.array(np.concatenate(scores), from_pandas=True),
            }
        )


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the top ``count`` positive scores, breaking ties by lowest index."""
    indices = np.flatnonzero(scores > 0)
    if len(indices) > count:
        indices = indices[
            scores[indices] >= np.partition(scores[indices], -count)[-count]
        ]
    return indices[np.argsort(-scores[indices], kind="stable")[:count]]


def _score_tile(count: int, members: pa.Table, links: pa.Table) -> pa.Table:
    """Return each basket's top ``count`` candidates within one block."""
    terms = _ScoreTerms(members, links)
    selected = []
    selected_scores = []
    for _, indices, weights in terms:
        scores = np.bincount(indices, weights)
        selected.append(_top_k_indices(scores, count))
        selected_scores.append(scores[selected[-1]])
    return terms.rows(selected, selected_scores)


def _shortlist_band(
    count: int, depth: int, favourites: list, members: pa.Table, links: pa.Table
) -> pa.Table:
    """Compute the ``_build_shortlists`` rows for one band."""
    terms = _ScoreTerms(members, links)
    selected = []
    selected_scores = []
    is_favourite = pc.is_in(
        terms.candidates, pa.array(favourites, terms.candidates.type)
    )
    may_be_omitted = ~is_favourite.to_numpy(False)
    bounds = links["bound"].to_numpy()
    slot_by_candidate = np.empty(len(terms.candidates), np.intp)
    for link_rows, indices, weights in terms:
        # Accumulate each candidate's score at the position of one of its terms to avoid a sort.
        slot_by_candidate[indices] = np.arange(len(indices))
        slots = slot_by_candidate[indices]
        scores = np.bincount(slots, weights)
        (used_slots,) = (scores > 0).nonzero()
        indices = indices[used_slots]
        scores = scores[used_slots]
        threshold = (
            np.partition(scores, -count)[-count] * _MARGIN
            if 0 < count <= len(scores)
            else 0.0
        )

        # Both sums use the same order, so they cancel exactly for a candidate on every list.
        total_bound = bounds[link_rows].cumsum()[-1]
        listed_bounds = np.bincount(
            slots, bounds[link_rows].repeat(terms.lengths[link_rows])
        )[used_slots]
        max_missing = (total_bound - listed_bounds) * may_be_omitted[indices]
        (shortlist,) = (scores + max_missing >= threshold).nonzero()
        is_partial = max_missing[shortlist] > 0
        if (total_bound > 0 and total_bound >= threshold) or np.count_nonzero(
            is_partial
        ) > depth:
            selected.append(np.array([-1]))
            selected_scores.append(np.array([np.nan]))
        else:
            selected.append(indices[shortlist])
            selected_scores.append(np.where(is_partial, np.nan, scores[shortlist]))
    return terms.rows(selected, selected_scores)


def _as_lists(weights: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's links into parallel ``others`` and ``weights`` arrays."""
    targets = weights.groupBy(*keys).agg(
        F.collect_list(F.struct("other", "weight")).alias("to")
    )
    return targets.select(*keys, "to.other", "to.weight").toDF(
        *keys, "others", "weights"
    )


def _build_exclusion_links(items: DataFrame) -> DataFrame:
    """Build self-links with weight -inf, which exclude items that are already in a basket."""
    return items.select(
        "item", F.col("item").alias("other"), F.lit(-math.inf).alias("weight")
    )


def _select_top_links(
    members: DataFrame, weights: DataFrame, favourites: list, depth: int
) -> DataFrame:
    """Return each basket item's top links, ``bound`` on omitted weights and ``baskets`` count."""
    items = materialize(members.groupBy("item").agg(F.count("*").alias("baskets")))
    is_favourite = F.col("other").isin(favourites)
    within_depth = F.col("rank") <= depth
    order_by = [F.desc("weight"), "other"]
    ranked = materialize(
        top_per_group(
            weights.where(~is_favourite), ["item"], order_by, depth + 1, "rank"
        )
    )
    top_links = union_all(
        [
            weights.where(is_favourite),
            ranked.where(within_depth),
            _build_exclusion_links(items),
        ]
    )
    bounds = ranked.where(~within_depth).select("item", F.col("weight").alias("bound"))
    adjacency_lists = _as_lists(top_links.join(items, "item"), "item", "baskets")
    return adjacency_lists.join(bounds, "item", "left").fillna({"bound": 0.0})


def _band_count(links: DataFrame, tile_rows: int) -> int:
    """Choose a band count so that each band's basket rows and adjacency lists fit in one task."""
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    band_counts = [parallelism * 2**power for power in range(20)]
    fractions = [
        F.least(F.col("baskets") / num_bands, F.lit(1)) for num_bands in band_counts
    ]
    num_entries, *loads = links.agg(
        F.sum("baskets"),
        *(F.sum(F.size("weights") * fraction) for fraction in fractions),
    ).first()
    return next(
        num_bands
        for num_bands, load in zip(band_counts, loads, strict=True)
        if max((num_entries or 0) / num_bands, (load or 0) / _TILES_PER_BAND)
        <= tile_rows
    )


def _build_shortlists(
    members: DataFrame,
    weights: DataFrame,
    favourites: list,
    count: int,
    depth: int,
    tile_rows: int,
) -> DataFrame:
    """Return every possible top-k ``item`` per ``basket``, using lists truncated to ``depth``.

    ``score`` is null if some of its terms may be missing. A basket that cannot be resolved at this
    depth gets a single row with a null item.
    """
    links = materialize(_select_top_links(members, weights, favourites, depth))
    num_bands = _band_count(links, tile_rows)
    banded = members.withColumn(
        "band", F.pmod(F.xxhash64("basket"), F.lit(num_bands)).cast("int")
    )
    band_links = lookup(
        links.drop("baskets"), banded.select("item", "band").distinct(), "item"
    )
    return (
        banded.repartitionById(num_bands, "band")
        .groupBy("band")
        .cogroup(
            band_links.toDF(*band_links.columns)
            .repartitionById(num_bands, "band")
            .groupBy("band")
        )
        .applyInArrow(
            partial(_shortlist_band, count, depth, favourites),
            members.withColumn("score", F.lit(0.0)).schema.toNullable(),
        )
    )


def _score_candidates(
    candidates: DataFrame, members: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute the exact score of each candidate basket-item pair, summing in item order."""
    candidates = materialize(candidates.select("basket", F.col("item").alias("other")))
    terms = materialize(members.join(candidates, "basket"))
    ordered_weights = F.sort_array(F.collect_list(F.struct("item", "weight")))["weight"]
    return (
        lookup(terms, weights, ["item", "other"])
        .groupBy("basket", "other")
        .agg(F.aggregate(ordered_weights, F.lit(0.0), lambda acc, x: acc + x))
        .toDF("basket", "item", "score")
    )


def _score_exhaustively(
    members: DataFrame, weights: DataFrame, count: int, tile_rows: int
) -> DataFrame:
    """Return each basket's top candidates in every block, using all weights.

    Rows are shuffled only to tiles where they have a match. A tile therefore never receives more
    items from one basket than it has weights, regardless of basket size.
    """
    weights = weights.unionByName(
        _build_exclusion_links(members.select("item").distinct())
    )
    weights, num_weights = materialize_with_total(weights, F.count("*"))
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(num_weights / tile_rows), math.isqrt(parallelism))
    num_bands = max(
        math.ceil(members.count() / tile_rows), math.ceil(parallelism / num_blocks)
    )

    blocked = weights.withColumn(
        "block", F.pmod(F.xxhash64("other"), F.lit(num_blocks))
    )
    links = materialize(_as_lists(blocked, "item", "block"))
    banded = members.withColumn("band", F.pmod(F.xxhash64("basket"), F.lit(num_bands)))

    def group_by_tile(df: DataFrame, item_partitions: DataFrame):
        tile_id = (F.col("band") * num_blocks + F.col("block")).cast("int")
        tiled = lookup(df, item_partitions.distinct(), "item").withColumn(
            "tile", tile_id
        )
        return (
            tiled.drop("band", "block")
            .repartitionById(num_bands * num_blocks, "tile")
            .groupBy("tile")
        )

    return (
        group_by_tile(banded, links.select("item", "block"))
        .cogroup(group_by_tile(links, banded.select("item", "band")))
        .applyInArrow(
            partial(_score_tile, count), members.withColumn("score", F.lit(0.0)).schema
        )
    )


def recommend_basket_items(
    members: DataFrame,
    weights: DataFrame,
    count: int,
    tile_rows: int = TILE_ROWS,
    depths: Sequence[int] = DEPTHS,
) -> DataFrame:
    """Recommend up to ``count`` new items per basket, as ``basket``, ``item`` and ``score``.

    ``members`` contains distinct (basket, item) rows and is read several times. ``weights``
    contains distinct item pairs with a positive weight. Neither may contain nulls. A candidate's
    score is the sum of the weights from the basket's items to that candidate. Ties are broken by
    item in ascending order.
    """
    members = members.toDF("basket", "item")
    weights = materialize(weights.toDF("item", "other", "weight"))
    incoming_weights = weights.groupBy("other").agg(F.sum("weight").alias("weight"))
    top_targets = incoming_weights.orderBy(F.desc("weight"), "other").take(
        max(depths, default=0)
    )

    results = []
    pending = members
    pending_weights = weights
    for depth in depths:
        favourites = [row.other for row in top_targets[:depth]]
        is_large = F.col("count") * 2 * depth > _TILES_PER_BAND * tile_rows
        large = materialize(
            pending.groupBy("basket").count().where(is_large).select("basket")
        )
        small = pending.join(large, "basket", "left_anti")
        candidates = materialize(
            _build_shortlists(
                small, pending_weights, favourites, count, depth, tile_rows
            )
        )
        results.append(candidates)
        unresolved = materialize(
            large.union(candidates.where(F.isnull("item")).select("basket"))
        )
        pending, num_pending = materialize_with_total(
            lookup(pending, unresolved, "basket", "left_semi"), F.count("*")
        )
        if not num_pending:
            break
        pending_weights = lookup(
            weights, materialize(pending[["item"]].distinct()), "item", "left_semi"
        )
    else:
        results.append(
            materialize(_score_exhaustively(pending, pending_weights, count, tile_rows))
        )

    candidates = union_all(results).where(F.isnotnull("item"))
    rescored = _score_candidates(candidates.where(F.isnull("score")), members, weights)
    scored = candidates.where(F.isnotnull("score")).union(rescored)
    return top_per_group(
        scored, ["basket"], [F.desc("score"), "item"], count, "rank"
    ).drop("rank")
