"""Reports that each apply one operator to a corpus folder and return one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.llm.corpus import (
    LANGUAGE_FOLD,
    QUALITY_FOLD,
    TOXICITY_FOLD,
    TRAINING_MIX,
    Fold,
    read_documents,
    read_table,
    read_training_rows,
)
from ludolake.llm.decontamination import find_leaks
from ludolake.llm.language import identify_language, train_language_model
from ludolake.llm.mixing import plan_mix
from ludolake.llm.personal_data import detect_pii_spans, train_pii_tagger
from ludolake.llm.personal_patterns import PII_KINDS
from ludolake.llm.quality import QUALITY_THRESHOLD, quality_score, train_quality_model
from ludolake.llm.repeats import remove_repeated_substrings
from ludolake.llm.simhash import near_duplicate_groups
from ludolake.llm.toxicity import TOXICITY_THRESHOLD, toxicity_score, train_toxicity


def _score_and_classify(
    documents: DataFrame, fold: Fold, score: Column, threshold: float
) -> DataFrame:
    scores = documents.select(
        "doc_id", fold.holds().alias("held_out"), score.alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on positive and unlabelled examples."""
    trusted = read_training_rows(spark, folder, "labels", QUALITY_FOLD).filter(
        "quality = 1"
    )
    model = train_quality_model(
        read_training_rows(spark, folder, "documents", QUALITY_FOLD), trusted
    )
    score = quality_score(F.col("text"), model)
    return _score_and_classify(
        read_documents(spark, folder), QUALITY_FOLD, score, QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag those the corpus filter would drop."""
    labels = read_training_rows(spark, folder, "labels", TOXICITY_FOLD)
    model = train_toxicity(read_table(spark, folder, "documents"), labels)
    score = toxicity_score(F.col("text"), model)
    return _score_and_classify(
        read_documents(spark, folder), TOXICITY_FOLD, score, TOXICITY_THRESHOLD
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, its confidence, and the thresholded result."""
    model = train_language_model(
        read_training_rows(spark, folder, "documents", LANGUAGE_FOLD)
    )
    prediction = identify_language(F.col("text"), model).alias("guess")
    return (
        read_documents(spark, folder)
        .select("doc_id", prediction)
        .select(
            "doc_id",
            LANGUAGE_FOLD.holds().alias("held_out"),
            F.col("guess.likeliest").alias("lang_pred"),
            F.col("guess.confidence").alias("score"),
            F.col("guess.language").alias("lang_accepted"),
        )
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document adds to the training mix and its source's target."""
    return plan_mix(read_documents(spark, folder), TRAINING_MIX)


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _count_spans(kind: str, spans: Column) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the standard-format spans."""
    tagger = train_pii_tagger(read_table(spark, folder, "documents"))
    standard_spans = F.filter("found", lambda span: ~span.tagged)
    return (
        read_documents(spark, folder)
        .select("doc_id", detect_pii_spans(F.col("text"), tagger).alias("found"))
        .select(
            "doc_id",
            *(_count_spans(kind.name, standard_spans) for kind in PII_KINDS),
            F.sha2(_format_spans(standard_spans), 256).alias("base_sha256"),
            _format_spans(F.col("found")).alias("spans"),
        )
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_substrings(read_documents(spark, folder)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and highest-overlap item.

    Rows with the same id are reported as one document, and so are all rows with a null id.
    """
    leaks = find_leaks(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    leaks_per_document = leaks.groupBy(F.col("doc_id").alias("leaking_id")).agg(
        F.count("*").alias("item_cnt"),
        F.max(F.struct("overlap", "cosine", "item_id", "answer_found")).alias(
            "closest"
        ),
    )
    doc_ids = read_table(spark, folder, "documents").select("doc_id")
    return doc_ids.join(
        leaks_per_document, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left"
    ).select(
        "doc_id",
        F.isnotnull("closest").alias("contaminated"),
        F.coalesce("item_cnt", F.lit(0)).alias("n_items"),
        "closest.*",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
