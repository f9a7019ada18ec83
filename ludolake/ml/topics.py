"""Topic modelling of positive and negative reviews.

A standard topic model of multilingual reviews just clusters them by language. Here each topic has
a word distribution per language, and all reviews with the same game and verdict share one topic
mixture, which aligns topics across languages (Mimno et al., EMNLP 2009). A per-language background
model accounts for common words, so no stop word lists are needed (Zhai, Velivelli and Yu, KDD 2004).

Terms are hashed into a fixed number of buckets (cells) per language, so model size is bounded
regardless of vocabulary size. The model is fitted by expectation maximization: in each iteration,
tasks compute expected word counts per topic for all documents, and Spark sums them per bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.measures import total
from ludolake.functions.text import folded
from ludolake.ml.topic_mixture import TopicMixture
from ludolake.ml.training import tokenize
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize, materialize_with_total
from ludolake.operators.ordered import number_rows
from ludolake.operators.rows import explode_non_null, literal_rows, top_per_group
from ludolake.sources.datasets import Source, open_source

# Languages beyond this number share hash buckets with other languages.
LANGUAGE_SLOTS = 32
CELLS_PER_LANGUAGE = 2**14
TERMS_SHOWN = 8
ITERATIONS = 6
# Target text bytes and count rows per aggregation task. Most terms occur only once per game, so
# task memory grows with partition size and the number of partitions must scale with the input.
TEXT_PER_TASK = 8 * 2**20
ROWS_PER_TASK = 1_000_000

_RESULT_SCHEMA = (
    "gameid string, topic_no int, topic_terms array<string>, topic_approval double, "
    "topic_share double, praise_share double, complaint_share double"
)


def _repartition_by_keys(
    rows: DataFrame, num_partitions: float, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` into ``num_partitions`` or the default parallelism, if larger."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(num_partitions), parallelism), *keys)


def _count_terms(reviews: DataFrame) -> DataFrame:
    """Count the reviews containing each term, per game, verdict and language.

    Groups with a lot of text are salted, and each salt produces its own rows of partial counts.
    """
    keys = ["gameid", "recommended", "language"]
    texts = reviews.withColumn("language", folded("language"))
    group_sizes, text_bytes = materialize_with_total(
        texts.groupBy(*keys).agg(F.sum(F.octet_length("review")).alias("bytes")),
        F.sum("bytes"),
    )
    num_salts = F.ceil(F.col("bytes") / (TEXT_PER_TASK / 4))
    salt = F.pmod(F.xxhash64("playerid", "review"), num_salts).alias("piece")
    texts = lookup(texts, materialize(group_sizes.where(num_salts > 1)), keys, "left")
    texts = _repartition_by_keys(
        texts.select(*keys, salt, "review"), text_bytes / TEXT_PER_TASK, *keys, "piece"
    )
    terms = explode_non_null(
        texts, F.array_distinct(tokenize("review")), "term", *keys, "piece"
    )
    return terms.groupBy(*keys, "piece", "term").count().drop("piece")


def _with_cells(term_counts: DataFrame) -> DataFrame:
    languages = number_rows(
        term_counts.select("language").distinct(), ["language"], "number"
    )
    slot = F.col("number") % LANGUAGE_SLOTS
    bucket = slot * CELLS_PER_LANGUAGE + F.pmod(
        F.xxhash64("term"), F.lit(CELLS_PER_LANGUAGE)
    )
    return lookup(term_counts, languages, "language").select(
        *term_counts.columns, bucket.alias("cell")
    )


def _build_vocabulary(term_counts: DataFrame) -> pd.DataFrame:
    """Return the sorted non-empty buckets with their total ``uses`` and most frequent ``term``."""
    term_totals = term_counts.groupBy("cell", "term").agg(F.sum("count").alias("uses"))
    buckets = term_totals.groupBy("cell").agg(
        F.max(F.struct("uses", "term"))["term"].alias("term"),
        F.sum("uses").alias("uses"),
    )
    return buckets.toArrow().sort_by("cell").to_pandas()


def _build_documents(term_counts: DataFrame, row_count: int) -> DataFrame:
    """Build one bag of words per game and verdict. The number of buckets bounds its size."""
    keys = ["gameid", "recommended", "cell"]
    num_partitions = row_count / ROWS_PER_TASK
    buckets = (
        _repartition_by_keys(term_counts, num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )
    return (
        _repartition_by_keys(buckets, num_partitions, "gameid", "recommended")
        .groupBy("gameid", "recommended")
        .agg(
            F.collect_list(F.struct("cell", "count")).alias("bag"),
            F.sum("count").alias("weight"),
        )
    )


def _init_topic_counts(
    documents: DataFrame, cells: np.ndarray, count: int
) -> np.ndarray:
    """Seed each topic with the word counts of one large document, covering both verdicts."""
    largest_first = [F.desc("weight"), "gameid", "recommended"]
    largest_docs = top_per_group(
        documents.drop("bag"), ["recommended"], largest_first, count, "rank"
    )
    order = [F.col("rank") > 1, *largest_first]
    # Select seeds without the bag column, or each task would sort every bag it reads.
    seed_keys = F.broadcast(largest_docs.orderBy(*order).limit(count).drop("weight"))
    seed_docs = (
        documents.join(seed_keys, ["gameid", "recommended"])
        .orderBy(*order)
        .limit(count)
        .toArrow()
    )
    mentions = np.zeros((len(cells), count))
    for topic, bag in enumerate(seed_docs["bag"]):
        buckets, counts = bag.values.flatten()
        mentions[np.searchsorted(cells, buckets), topic] = counts
    return mentions


def _fit(
    documents: DataFrame, vocabulary: pd.DataFrame, count: int
) -> tuple[TopicMixture, np.ndarray]:
    """Fit the topic model and return it with each term's salience in each topic."""
    buckets = vocabulary["cell"].to_numpy()
    languages = buckets // CELLS_PER_LANGUAGE

    def sum_by_language(values: np.ndarray) -> np.ndarray:
        return pd.DataFrame(values).groupby(languages).transform("sum").to_numpy()

    term_totals = vocabulary[["uses"]].to_numpy()
    background_probs = term_totals / sum_by_language(term_totals)

    def compute_salience(mentions: np.ndarray) -> np.ndarray:
        expected = background_probs * sum_by_language(mentions)
        return mentions - expected - 2 * np.sqrt(expected)

    def build_model(mentions: np.ndarray) -> TopicMixture:
        # Background smoothing keeps a topic defined in languages where it has no counts.
        smoothed = mentions + background_probs
        return TopicMixture(
            buckets, background_probs[:, 0], smoothed / sum_by_language(smoothed)
        )

    model = build_model(
        compute_salience(_init_topic_counts(documents, buckets, count)).clip(min=0)
    )
    topic_sums = [
        F.sum(F.col("mentions")[topic]).alias(f"topic_{topic}")
        for topic in range(count)
    ]
    for _ in range(ITERATIONS):
        topic_counts = (
            documents.mapInArrow(
                model.term_mentions, "term_no long, mentions array<double>"
            )
            .groupBy("term_no")
            .agg(*topic_sums)
            .toArrow()
            .to_pandas()
            .set_index("term_no")
        )
        mentions = topic_counts.reindex(range(len(buckets)), fill_value=0).to_numpy()
        model = build_model(mentions)
    return model, compute_salience(mentions)


def _explode_topics(mentions: DataFrame) -> DataFrame:
    return mentions.select(
        "gameid",
        "recommended",
        F.aggregate("mentions", F.lit(0.0), lambda acc, x: acc + x).alias("all_words"),
        F.posexplode("mentions").alias("topic_no", "words"),
    )


def _compute_topic_shares(mentions: DataFrame, topics: DataFrame) -> DataFrame:
    """Compute each game's topic shares from the per-document topic counts in ``mentions``."""
    mentions, row_count = materialize_with_total(mentions, F.sum(F.size("mentions")))
    is_positive = F.col("recommended")
    approval_rate = F.try_divide(
        total(F.when(is_positive, F.col("words"))), F.sum("words")
    )
    approval = (
        _explode_topics(mentions)
        .groupBy("topic_no")
        .agg(approval_rate.alias("topic_approval"))
    )

    def share_where(condition: Column) -> Column:
        words, all_words = (
            F.sum(F.when(condition, F.col(c))) for c in ("words", "all_words")
        )
        return words / all_words

    by_topic = _explode_topics(
        _repartition_by_keys(mentions, row_count / ROWS_PER_TASK, "gameid")
    )
    shares = by_topic.groupBy("gameid", "topic_no").agg(
        share_where(F.lit(True)).alias("topic_share"),
        share_where(is_positive).alias("praise_share"),
        share_where(~is_positive).alias("complaint_share"),
    )
    topic_metadata = topics.join(approval, "topic_no")
    return shares.join(F.broadcast(topic_metadata), "topic_no").select(
        "gameid", *topic_metadata.columns, *shares.columns[2:]
    )


def review_topics(spark: SparkSession, source: Source, count: int = 16) -> DataFrame:
    """Return each game's mixture of ``count`` topics across all, positive and negative reviews.

    ``topic_approval`` is the fraction of a topic's mentions, across all games, that come from
    positive reviews. If a game has no reviews with a given verdict, that verdict's share is null.
    """
    reviews = open_source(spark, source).cleaned("reviews_l")
    term_counts, row_count = materialize_with_total(_count_terms(reviews), F.count("*"))
    term_counts = _with_cells(term_counts)
    vocabulary = _build_vocabulary(term_counts)
    if vocabulary.empty:
        return literal_rows(spark, [], _RESULT_SCHEMA)

    documents = materialize(_build_documents(term_counts, row_count))
    model, salience = _fit(documents, vocabulary, count)
    top_terms = vocabulary["term"].to_numpy()[np.argsort(-salience.T)[:, :TERMS_SHOWN]]
    topics = literal_rows(
        spark, enumerate(top_terms.tolist()), "topic_no int, topic_terms array<string>"
    )
    schema = "gameid string, recommended boolean, mentions array<double>"
    return _compute_topic_shares(
        documents.mapInArrow(model.document_mentions, schema), topics
    )
