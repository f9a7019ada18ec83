"""Five-stage pipeline that builds a training mix from a raw corpus.

Each stage takes the session, the previous stage's output and the corpus directory, which also
contains ``labels`` and ``benchmark``. All stages except the last preserve the input columns.
Texts are processed in full, extra columns pass through regardless of name, and empty input
produces empty output.

Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake import build_session
from ludolake.llm.corpus import (
    TOXICITY_FOLD,
    TRAINING_MIX,
    read_documents,
    read_table,
    read_training_rows,
)
from ludolake.llm.decontamination import drop_contaminated
from ludolake.llm.mixing import mix_sources
from ludolake.llm.personal_data import mask_pii, train_pii_tagger
from ludolake.llm.simhash import drop_near_duplicates
from ludolake.llm.toxicity import drop_toxic, train_toxicity
from ludolake.operators.lineage import materialize_steps


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus's labelled documents.

    Each row is classified independently. Null or empty text is treated as non-toxic.
    """
    labels = read_training_rows(spark, sf_dir, "labels", TOXICITY_FOLD)
    return drop_toxic(
        docs, train_toxicity(read_table(spark, sf_dir, "documents"), labels)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest id in each group.

    Exact duplicates collapse to one row, as do all texts that are null or contain no words. A row
    with a null id is kept only if every id in its group is null.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or paraphrased.

    Null and empty texts are kept. If the benchmark is empty, no rows are dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def anonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` if the column is present.

    No rows are dropped, and null text remains null.
    """
    masked = mask_pii(docs, train_pii_tagger(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering the copies in ``copy_no``.

    A null source is treated as a separate source, and null text counts as zero words.
    """
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", anonymise),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table, materializing each result as Parquet.

    Each result is deleted once the next is written, so at most two are on disk at a time.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_steps(read_documents(spark, sf_dir), steps)


def main() -> None:
    parser = ArgumentParser(description="Turn a raw corpus into a training mix.")
    parser.add_argument(
        "corpus", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
