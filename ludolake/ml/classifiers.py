"""Classifiers for reviews and store pages. Each model is saved and reloaded before scoring."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.analytics.entities import get_latest_review_versions
from ludolake.functions.scalars import boolean, epoch_day, integer, number
from ludolake.ml.training import fit_and_reload, fit_binary, tokenize, with_probability
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.rows import literal_rows, repartition_if_small
from ludolake.sources.datasets import Source, open_source

# Feature hashing keeps model size independent of vocabulary size.
REVIEW_FEATURES = 2**18
DESCRIPTION_FEATURES = 2**15
# Additive smoothing: the pseudo-count added to each word in each class.
WORD_SMOOTHING = 3.0

# Features available when a review is posted. Its votes, score and comments would leak the label.
AUTHOR_NUMERIC_COLUMNS = (
    "author_num_games_owned",
    "author_num_reviews",
    "author_playtime_forever",
    "author_playtime_at_review",
)
REVIEW_FLAGS = (
    "recommended",
    "steam_purchase",
    "received_for_free",
    "written_during_early_access",
)


def _add_class_weights(train_df: DataFrame) -> DataFrame:
    """Add a ``weight`` column that balances the classes without changing their priors.

    Otherwise smoothing biases every rare word towards the minority class. The weight removed from
    the majority class is assigned to a single example with no tokens.
    """
    class_counts = dict(train_df.groupBy("label").count().collect())
    minority_count = min(class_counts.values(), default=0)
    weights = [
        F.when(F.col("label") == label, minority_count / count)
        for label, count in class_counts.items()
    ]
    prior_correction = literal_rows(
        train_df.sparkSession,
        (
            ([], label, count - minority_count)
            for label, count in class_counts.items()
            if count > minority_count
        ),
        "tokens array<string>, label double, weight double",
    )
    return train_df.withColumn("weight", F.coalesce(*weights, F.lit(1.0))).union(
        prior_correction
    )


def review_verdict_classifier(
    spark: SparkSession, source: Source, model_path: str | None = None
) -> DataFrame:
    """Predict the probability that each review in the small, unlabelled dataset is positive.

    Trains naive Bayes on the large dataset's review text in a single pass. Reviews in both
    datasets are held out, and their ``known_verdict`` is returned for evaluation.
    """
    data = open_source(spark, source)
    join_keys = ["player", "game"]
    key_columns = {
        "player": F.col("playerid").cast("string"),
        "game": F.col("gameid").cast("string"),
    }
    unlabelled = data.cleaned("reviews_s").withColumns(key_columns)
    holdout_keys = unlabelled.select(
        *join_keys, F.lit(True).alias("held_out")
    ).distinct()
    labelled = materialize(
        lookup(
            data.cleaned("reviews_l").withColumns(key_columns),
            holdout_keys,
            join_keys,
            "left",
        ).select(*join_keys, "review", "recommended", "held_out")
    )
    train_df = repartition_if_small(labelled.filter(F.isnull("held_out"))).select(
        tokenize("review").alias("tokens"),
        F.col("recommended").cast("double").alias("label"),
    )
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=REVIEW_FEATURES,
        binary=True,
    )
    naive_bayes = NaiveBayes(smoothing=WORD_SMOOTHING, weightCol="weight")
    model = fit_binary(
        Pipeline(stages=[hashing_tf, naive_bayes]),
        _add_class_weights(train_df),
        model_path,
    )

    consistent_label = F.when(
        F.min("recommended") == F.max("recommended"), F.min("recommended")
    )
    holdout_labels = (
        labelled.filter("held_out")
        .groupBy(*join_keys)
        .agg(consistent_label.alias("known_verdict"))
    )
    reviews = lookup(
        repartition_if_small(unlabelled), holdout_labels, join_keys, "left"
    )
    scored = with_probability(model, reviews.withColumn("tokens", tokenize("review")))
    return scored.select("playerid", "gameid", "review", "known_verdict", "probability")


def _helpfulness_features() -> Column:
    def log_scale(value: Column) -> Column:
        return F.log1p(F.greatest(value, F.lit(0.0)))

    log_length = log_scale(F.col("characters"))
    author_features = [number(F.col(column)) for column in AUTHOR_NUMERIC_COLUMNS]
    flags = [boolean(F.col(column)).cast("double") for column in REVIEW_FLAGS]
    return F.array(
        log_length,
        log_length * log_length,
        log_scale(F.col("bytes")),
        *(log_scale(value) for value in author_features),
        *(value.isNull().cast("double") for value in author_features),
        *(F.coalesce(flag, F.lit(0.5)) for flag in flags),
    )


def helpful_review_model(
    spark: SparkSession,
    source: Source,
    model_path: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Predict the probability of a helpful vote for each review written on or after ``cutoff``.

    Trains a logistic regression on the length, flags and author features of earlier reviews.
    """
    # Compute text lengths before deduplicating to avoid shuffling the review text.
    length_columns = {
        "characters": F.length("review"),
        "bytes": F.octet_length("review"),
    }
    reviews = materialize(
        get_latest_review_versions(
            open_source(spark, source).raw("reviews_l").withColumns(length_columns)
        )
        .filter(F.col("characters").isNotNull())
        .select(
            "review_id",
            (epoch_day(F.col("text_created")) >= cutoff).alias("is_new"),
            (integer(F.col("votes_helpful")) > 0).alias("was_helpful"),
            _helpfulness_features().alias("features"),
        )
        .dropna(subset=["is_new", "was_helpful"])
    ).withColumn("features", array_to_vector(F.col("features")))
    train_df = reviews.filter(~F.col("is_new")).select(
        "features", F.col("was_helpful").cast("double").alias("label")
    )
    regression = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
    model = fit_binary(Pipeline(stages=[regression]), train_df, model_path)
    scored = with_probability(model, reviews.filter("is_new"))
    return scored.select("review_id", "was_helpful", "probability")


def genre_from_description(
    spark: SparkSession,
    source: Source,
    model_path: str | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Predict the main genre of each game released on or after ``cutoff`` from its store page."""
    pages = (
        open_source(spark, source)
        .cleaned("games_description")
        .select(
            "game_name",
            "release_date",
            F.get("genres", 0).alias("main_genre"),
            F.concat_ws(" ", "short_description", "long_description").alias("text"),
        )
        .filter(F.col("main_genre").isNotNull())
    )
    pages = materialize(
        repartition_if_small(pages).withColumn("tokens", tokenize("text")).drop("text")
    )
    is_new = F.col("release_date") >= cutoff
    output_columns = ["game_name", "release_date", "main_genre"]
    train_df = pages.filter(~is_new)
    if train_df.isEmpty():
        null_prediction = F.lit(None).cast("string").alias("predicted_genre")
        return pages.filter(is_new).select(*output_columns, null_prediction)

    # Fit the indexer outside the pipeline so the saved model needs only text to predict.
    genre_indexer = StringIndexer(inputCol="main_genre", outputCol="label").fit(
        train_df
    )
    stages = [
        HashingTF(
            inputCol="tokens", outputCol="counts", numFeatures=DESCRIPTION_FEATURES
        ),
        IDF(inputCol="counts", outputCol="weighted", minDocFreq=2),
        Normalizer(inputCol="weighted", outputCol="features"),
        NaiveBayes(modelType="complement"),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_genre",
            labels=genre_indexer.labels,
        ),
    ]
    model = fit_and_reload(
        Pipeline(stages=stages), genre_indexer.transform(train_df), model_path
    )
    return model.transform(pages.filter(is_new)).select(
        *output_columns, "predicted_genre"
    )
