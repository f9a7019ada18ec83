"""Small synthetic test corpora, with text generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.rows import literal_rows

SYLLABLES = "ba do ki lu me no pa ri so tu ve zi an el or un".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row label digest place size count key document leader identity copies weight target terms "
    "fingerprint component doc bytes edges cut entry score _range _key_hash"
).split()


def generate_text(
    seed: object, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def to_string_array(texts: Iterable[str]) -> pa.Array:
    return pa.array(list(texts), pa.string())


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples. Source defaults to ``web``."""
    padded_rows = ((*row, "web")[:3] for row in rows)
    return literal_rows(spark, padded_rows, "doc_id long, text string, source string")


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long text, duplicates and a null ID."""
    return [
        (9001, None, None),
        (9002, "", "web"),
        (9003, " \t\n", "web"),
        (9004, generate_text("long", 60_000), "books"),
        (9005, generate_text("twice", 40), "web"),
        (9005, generate_text("twice", 40), "web"),
        (9006, generate_text("first", 40), None),
        (9006, generate_text("second", 40), "web"),
        (None, generate_text("anonymous", 40), "web"),
        (9007, "中文 🙂 \x00 É", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("odd.map")
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert all(row["odd.map"] == [(1, 2)] for row in rows)


def read_parquet_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def area_under_roc(labels: list[int], scores: list[float]) -> float:
    labels = np.array(labels, bool)
    scores = np.array(scores)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)
