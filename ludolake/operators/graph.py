"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is saved to the shared checkpoint directory, which keeps query plans short and
limits recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize, materialize_with_total
from ludolake.operators.local_components import first_reachable
from ludolake.operators.ordered import number_rows
from ludolake.session import shuffle_partitions

Deliver = Callable[[DataFrame], DataFrame]

_LABEL_BITS = 32


@contextmanager
def resident_edges(edges: DataFrame, sender: str) -> Iterator[Deliver]:
    """Partition and cache the edges, and yield a function that joins them to the sender state.

    Each iteration then shuffles only the state, one row per node. For a hub (a sender with more
    edges than the average partition), the edges are salted across all partitions and the state is
    replicated for each salt. There cannot be more hubs than partitions.
    """
    num_partitions = shuffle_partitions(edges.sparkSession)
    edges, num_edges = materialize_with_total(edges, F.count("*"))
    hubs = (
        edges.groupBy(sender)
        .count()
        .filter(F.col("count") > num_edges / num_partitions)
    )
    num_salts = F.when(
        F.col(sender).isin([row[0] for row in hubs.collect()]), num_partitions
    ).otherwise(1)
    cached_edges = (
        edges.withColumn("_salt", F.pmod(F.hash(*edges.columns), num_salts))
        .repartition(num_partitions, sender, "_salt")
        .sortWithinPartitions(sender, "_salt")
        .persist()
    )
    cached_edges.count()

    def join_state(state: DataFrame) -> DataFrame:
        salted_state = state.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return cached_edges.join(salted_state, [sender, "_salt"]).drop("_salt")

    try:
        yield join_state
    finally:
        cached_edges.unpersist()


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run weighted PageRank for a fixed number of iterations, returning ``node`` and ``score``.

    ``edges`` has ``src``, ``dst`` and ``weight``, and is read several times. Every node must appear
    as a ``src``, with a null ``dst`` if necessary. Dangling nodes (those with no outgoing weight)
    distribute their score evenly across all nodes.
    """
    has_dst = F.col("dst").isNotNull()
    nodes, num_nodes = materialize_with_total(
        edges.groupBy("src").agg(
            F.sum(F.when(has_dst, F.col("weight"))).alias("outgoing")
        ),
        F.count("*"),
    )
    transitions = lookup(edges.filter(has_dst), nodes, "src").select(
        "src", "dst", (F.col("weight") / F.col("outgoing")).alias("share")
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.select(
        "src", F.col("src").alias("dst"), F.lit(0.0).alias("share")
    )

    # Scores sum to 1, so any mass not received over an edge is distributed evenly.
    def compute_scores(state: DataFrame, total_received: float) -> DataFrame:
        base_score = (1 - damping * total_received) / max(num_nodes, 1)
        return state.select(
            "src", (damping * F.col("received") + base_score).alias("score")
        )

    scores = compute_scores(nodes.withColumn("received", F.lit(0.0)), 0.0)
    with resident_edges(transitions.union(self_loops), "src") as join_state:
        for _ in range(iterations):
            contributions = (
                join_state(scores)
                .groupBy(F.col("dst").alias("src"))
                .agg(F.sum(F.col("score") * F.col("share")).alias("received"))
            )
            scores = compute_scores(
                *materialize_with_total(contributions, F.sum("received"))
            )
    return scores.toDF("node", "score")


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Run synchronous label propagation on undirected edges, returning ``node`` and ``label``.

    Each node starts with its own name as its label, then adopts the most frequent label among
    itself and its neighbours (the smallest on ties). Supports up to two billion nodes.
    """
    edges = edges.toDF("a", "b")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    # Integer IDs assigned in name order are cheaper to shuffle and avoid sort-based aggregation.
    nodes = materialize(number_rows(nodes, ["name"], "number"))
    encoded_edges = lookup(
        lookup(edges, nodes.toDF("a", "x"), "a"), nodes.toDF("b", "y"), "b"
    )
    message_edges = encoded_edges.select(
        F.stack(F.lit(4), "x", "y", "y", "x", "x", "x", "y", "y").alias(
            "node", "listener"
        )
    )
    labels = nodes.select(F.col("number").alias("node"), F.col("number").alias("label"))
    # The minimum key has the highest count, with ties broken by the label in the low bits.
    sort_key = F.col("label") - F.count("*") * 2**_LABEL_BITS
    with resident_edges(message_edges.distinct(), "node") as join_state:
        for _ in range(iterations):
            labels = materialize(
                join_state(labels)
                .groupBy(F.col("listener").alias("node"), "label")
                .agg(sort_key.alias("ballot"))
                .groupBy("node")
                .agg(F.min("ballot").bitwiseAND(2**_LABEL_BITS - 1).alias("label"))
            )
    decoded = lookup(
        labels.join(nodes.toDF("a", "node"), "node"), nodes.toDF("b", "label"), "label"
    )
    return decoded.select("a", "b").toDF("node", "label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected graph to its ``component``, identified by a member node.

    The graph is contracted until no edges remain. Each step orders the nodes by a new hash and
    maps each to the first node reachable within one task's partition of the edges. Even a long
    chain shrinks by a constant factor per step (Bögeholz, Brand and Todor, ICDE 2020).
    """
    edges = materialize(edges.toDF("a", "b"))
    node_type = dict(edges.dtypes)["a"]
    mappings: list[DataFrame] = []

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(len(mappings))).alias(f"{node_col}_place")

    remaining = True
    while remaining:
        mapping = materialize(
            edges.select("a", "b", hash_node("a"), hash_node("b"))
            .mapInArrow(first_reachable, f"node {node_type}, near {node_type}")
            .groupBy("node")
            .agg(F.min(F.struct(hash_node("near"), "near"))["near"].alias("component"))
        )
        mappings.append(mapping)
        remapped = lookup(
            lookup(edges, mapping.toDF("a", "x"), "a"), mapping.toDF("b", "y"), "b"
        )
        edges, remaining = materialize_with_total(
            remapped.filter(F.col("x") != F.col("y"))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            F.count("*"),
        )
    return _compose_node_mappings(mappings)


def _compose_node_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-step node mappings in reverse, starting from the last and smallest."""
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        composed = lookup(
            mapping, composed.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return composed
