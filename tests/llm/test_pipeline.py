"""Tests for the corpus pipeline. All insults and addresses are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ludolake.operators.lineage import materialize
from ludolake.operators.rows import literal_rows
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    corpus,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records

TOXIC_DOC_IDS = range(0, 80, 4)
BENCHMARK_TEXT = generate_text("item", 30)


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(rows: list[tuple]) -> str:
        documents = corpus(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        labels = [(n, int(n in TOXIC_DOC_IDS)) for n in range(80)]
        tables = {
            "documents": with_conflicting_columns(documents),
            "labels": literal_rows(spark, labels, "doc_id long, toxic int"),
            "benchmark": literal_rows(
                spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
            ),
        }
        for name, table in tables.items():
            table.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_affects_only_expected_documents(spark, write_corpus):
    original = generate_text("original", 4_000)
    data_dir = write_corpus(
        [
            *(
                (n, generate_text(n, 50) + " vermin" * 2 * (n in TOXIC_DOC_IDS))
                for n in range(80)
            ),
            *edge_case_rows(),
            (100, original),
            (101, original),
            (102, original + " extra"),
            (
                103,
                f"{generate_text(103, 90)} {BENCHMARK_TEXT.upper()} {generate_text(-103, 90)}",
            ),
            (
                104,
                f"{generate_text(104, 20)} jane@example.com {generate_text(-104, 20)}",
            ),
        ]
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    results = [collect_records(df) for df in stage_dfs]
    id_counts = [Counter(row["doc_id"] for row in rows) for rows in results]
    dropped_ids = [
        sorted(before - after)
        for before, after in zip(id_counts, id_counts[1:-1], strict=False)
    ]
    assert dropped_ids == [list(TOXIC_DOC_IDS), [101, 102, 9002, 9003, 9005], [103], []]

    *_, decontaminated, masked, mixed = results
    changed_texts = {row["text"] for row in masked} - {
        row["text"] for row in decontaminated
    }
    assert changed_texts == {
        f"{generate_text(104, 20)} <EMAIL> {generate_text(-104, 20)}"
    }
    assert all(
        row["n_chars"] == len(row["text"]) for row in masked if row["text"] is not None
    )
    assert_conflicting_columns_preserved(mixed)
    assert set(id_counts[-1]) <= set(id_counts[-2])
    assert len(masked) < len(mixed) <= 2 * len(masked)


def test_empty_corpus_returns_no_rows(spark, write_corpus):
    assert collect_records(corpus_pipeline.run(spark, write_corpus([]))) == []
