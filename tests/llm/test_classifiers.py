"""Tests for the quality, toxicity and language models. All insults, groups and languages are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ludolake.llm import queries
from ludolake.llm.language import (
    fit_language_model,
    identify_language,
    train_language_model,
)
from ludolake.llm.quality import (
    fit_quality_model,
    non_negative_risk_slopes,
    quality_score,
    train_quality_model,
)
from ludolake.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    toxicity_score,
    train_toxicity,
)
from ludolake.llm.training import SampleLimit, sample_labelled_texts
from ludolake.operators.rows import literal_rows
from tests.llm.support import (
    area_under_roc,
    assert_conflicting_columns_preserved,
    corpus,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples

LANGUAGE_SYLLABLES = {
    "north": "sk ur gh ø kk tr".split(),
    "south": "la mi ña to ci ré".split(),
}


def get_holdout_labels_and_rows(
    rows: list[dict], data_dir: str, label_col: str
) -> tuple[list, list]:
    labels = {
        row["doc_id"]: row[label_col] for row in read_parquet_rows(data_dir, "labels")
    }
    holdout_rows = [
        row for row in rows if row["held_out"] and labels.get(row["doc_id"]) is not None
    ]
    return [labels[row["doc_id"]] for row in holdout_rows], holdout_rows


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    documents = corpus(
        spark, [*((n, generate_text(n, 20)) for n in range(400)), *edge_case_rows()]
    )
    label_rows = [
        *((n, n % 40 == 0) for n in range(400)),
        (9004, True),
        (9005, None),
        (None, True),
    ]
    labels = literal_rows(spark, label_rows * 2, "doc_id long, label boolean")
    limit = SampleLimit(documents=60, text_bytes=6_000)
    texts, sampled_labels = sample_labelled_texts(documents, labels, limit)
    assert 30 < len(texts) == len(set(texts.to_pylist())) <= 60
    assert sum(map(len, texts.to_pylist())) <= 6_000
    assert sampled_labels.sum() == 10
    assert (
        sample_labelled_texts(documents.repartition(5), labels.repartition(3), limit)[0]
        == texts
    )


def test_toxicity_model_learns_nonlinear_feature_interactions():
    def make_examples(seeds: range) -> tuple[pa.Array, np.ndarray]:
        insults = ["vermin", "lovely"]
        targets = ["zorbians", "weather"]
        texts = [
            f"{generate_text(n, 6)} {insults[n % 2]} {targets[n // 2 % 2]}"
            for n in seeds
        ]
        return to_string_array(texts), np.array([n % 2 == n // 2 % 2 for n in seeds])

    model = fit_toxicity(*make_examples(range(1_200)))
    texts, is_toxic = make_examples(range(1_200, 1_400))
    assert np.mean((model.scores(texts).to_numpy() > 0.5) == is_toxic) > 0.95
    model.weights["factors"][:] = 0
    assert np.mean((model.scores(texts).to_numpy() > 0.5) == is_toxic) < 0.8


@pytest.mark.parametrize("good_share", [0.3, 0.8])
def test_quality_model_estimates_prior_and_detects_unlabelled_negatives(good_share):
    def make_low_quality_text(seed: int) -> str:
        return generate_text(seed, 60).upper().replace(" ", "!! ")

    rng = random.Random(0)
    unlabelled = [
        generate_text(n, 60) if rng.random() < good_share else make_low_quality_text(n)
        for n in range(600)
    ]
    positives = [generate_text(-n, 60) for n in range(300)]
    model = fit_quality_model(
        to_string_array(positives + unlabelled), np.arange(900) < 300
    )
    assert model.prior == pytest.approx(good_share, abs=0.07)
    good_score, bad_score = model.scores(
        to_string_array([generate_text("new", 60), make_low_quality_text(1_000)])
    ).to_pylist()
    assert bad_score < 0.5 < 0.7 < good_score


def test_gradients_are_reversed_when_risk_is_negative():
    positive_logits = np.full(4, 9.0)
    unlabelled_logits = np.full(4, -9.0)
    positive_grads, unlabelled_grads = non_negative_risk_slopes(
        positive_logits, unlabelled_logits, 0.5
    )
    assert (positive_grads > 0).all() and (unlabelled_grads < 0).all()
    assert (
        non_negative_risk_slopes(positive_logits, -unlabelled_logits, 0.5)[0] < 0
    ).all()


def test_indistinguishable_languages_are_undetermined():
    syllables = {**LANGUAGE_SYLLABLES, "twin": LANGUAGE_SYLLABLES["south"]}
    languages = list(syllables) * 150
    texts = to_string_array(
        generate_text(n, 60, syllables[language])
        for n, language in enumerate(languages)
    )
    model = fit_language_model(texts, np.array(languages), precision=0.97)

    def predict(language: str) -> list[dict]:
        return model.guesses(
            to_string_array(
                generate_text(-n, 40, LANGUAGE_SYLLABLES[language]) for n in range(50)
            )
        ).to_pylist()

    assert (
        Counter(prediction["language"] for prediction in predict("north"))["north"]
        >= 48
    )
    assert {prediction["language"] for prediction in predict("south")} == {"und"}
    assert {prediction["likeliest"] for prediction in predict("south")} <= {
        "south",
        "twin",
    }
    assert np.mean([prediction["confidence"] for prediction in predict("south")]) < 0.7


def test_training_and_scoring_handle_edge_case_rows(spark):
    regular_rows = [
        (n, generate_text(n, 30) + " vermin" * (n % 2), "web") for n in range(80)
    ]
    long_toxic_row = (99, generate_text("long", 60_000) + " vermin" * 3_000, "web")
    documents = with_conflicting_columns(
        corpus(spark, [*edge_case_rows(), *regular_rows, long_toxic_row])
    )
    label_rows = [(n, n % 2) for n in range(80)]
    label_rows += [(9001, 0), (9005, 0), (9005, 1), (None, 1), (3, None)]
    labels = literal_rows(spark, label_rows, "doc_id long, toxic int")

    non_toxic_df = drop_toxic(documents, train_toxicity(documents, labels))
    quality = quality_score(F.col("text"), train_quality_model(documents, labels))
    prediction = identify_language(
        F.col("text"),
        train_language_model(non_toxic_df.withColumn("lang", non_toxic_df.source)),
    )
    rows = collect_records(
        non_toxic_df.withColumns({"good": quality, "guess": prediction})
    )
    assert_conflicting_columns_preserved(rows)
    assert [row["doc_id"] for row in rows] == [
        row[0] for row in [*edge_case_rows(), *regular_rows[::2]]
    ]
    assert all(0 <= row["good"] <= 1 for row in rows)
    assert rows[0]["good"] == rows[1]["good"]
    undetermined_ids = [
        row["doc_id"] for row in rows if row["guess"]["likeliest"] == "und"
    ]
    assert undetermined_ids == [9001, 9002, 9003]


def test_models_trained_on_empty_corpus_return_neutral_predictions(spark):
    empty_df = corpus(spark, []).withColumns({"lang": F.lit("en"), "toxic": F.lit(1)})
    text = F.col("text")
    scores = [
        toxicity_score(text, train_toxicity(empty_df, empty_df)).alias("toxic"),
        quality_score(text, train_quality_model(empty_df, empty_df)).alias("good"),
        identify_language(text, train_language_model(empty_df))["likeliest"],
    ]
    assert collect_sorted_tuples(corpus(spark, [(1, "any text")]).select(scores)) == [
        (0.5, 0.5, "und")
    ]
    assert collect_sorted_tuples(empty_df.select(scores)) == []


@pytest.mark.parametrize(
    ("report", "label", "fold"),
    [
        (queries.quality_scores, "quality", (4, 2)),
        (queries.toxicity_scores, "toxic", (3, 1)),
    ],
)
def test_holdout_scores_are_accurate_without_label_leakage(
    spark, small_store, tmp_path, report, label, fold
):
    def is_held_out(row: dict) -> bool:
        return zlib.crc32(str(row["doc_id"]).encode()) % fold[0] == fold[1]

    rows = collect_records(report(spark, small_store))
    assert all(row["held_out"] == is_held_out(row) for row in rows)
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    true_labels, holdout_rows = get_holdout_labels_and_rows(rows, small_store, label)
    assert area_under_roc(true_labels, [row["score"] for row in holdout_rows]) > 0.9
    assert (
        np.mean(np.array(true_labels) == [row["predicted"] for row in holdout_rows])
        > 0.95
    )

    flipped_labels = [
        row | {label: row[label] ^ is_held_out(row)}
        for row in read_parquet_rows(small_store, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_store}/documents.parquet")
    assert collect_sorted_tuples(report(spark, str(tmp_path))) == sorted(
        tuple(row.values()) for row in rows
    )


def test_language_predictions_are_accurate_on_holdout(spark, small_store):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(small_store, "documents")
    }
    rows = collect_records(queries.document_languages(spark, small_store))
    assert len(rows) == len(true_labels)
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.97
