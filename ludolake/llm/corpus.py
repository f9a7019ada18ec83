"""Corpus table readers, holdout folds and the training mix configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.llm.mixing import MixConfig, round_robin_weights
from ludolake.operators.rows import repartition_if_small

TRAINING_MIX = MixConfig(round_robin_weights([3, 1, 2]), budget=1.5, max_epochs=2.0)


@dataclass(frozen=True)
class Fold:
    """Selects the documents where ``crc32(str(doc_id)) % modulus == remainder``."""

    remainder: int
    modulus: int

    def holds(self) -> Column:
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)


# Each model's fold is held out from its training data so that it can be used for evaluation.
QUALITY_FOLD = Fold(remainder=2, modulus=4)
LANGUAGE_FOLD = Fold(remainder=2, modulus=4)
TOXICITY_FOLD = Fold(remainder=1, modulus=3)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents with enough partitions to use every core."""
    return repartition_if_small(read_table(spark, corpus_dir, "documents"))


def read_training_rows(
    spark: SparkSession, corpus_dir: str, name: str, holdout: Fold
) -> DataFrame:
    """Read ``documents`` or ``labels``, excluding the holdout fold."""
    return read_table(spark, corpus_dir, name).filter(~holdout.holds())
