"""Deterministic keys and hashes derived only from row content, so task retries reproduce them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.operators.rows import top_per_group


def uniform(*columns: Column) -> Column:
    """Hash the column values to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def text_digest() -> Column:
    """Hash ``text`` to distinguish different texts that share a ``doc_id``."""
    return F.xxhash64("text").alias("digest")


def document_key(*text_columns: str) -> Column:
    """Build the composite key that identifies a document, as a struct so joins are null-safe."""
    # Cast to the type the key has once stored, so that a join can reuse a shuffle on this key.
    fields = [
        "doc_id: long",
        "digest: long",
        *(f"{name}: string" for name in text_columns),
    ]
    return F.struct("doc_id", text_digest(), *text_columns).cast(
        f"struct<{', '.join(fields)}>"
    )


def unpack_with_overrides(
    row: Column, field_names: list[str], **overrides: Column
) -> list[Column]:
    """Return the given struct fields followed by ``overrides``, which replace same-named fields."""
    fields = {name: row[name] for name in field_names if name.lower() not in overrides}
    return [column.alias(name) for name, column in (fields | overrides).items()]


def deduplicate_by_key(df: DataFrame, **keys: Column) -> DataFrame:
    """Deterministically keep one row per key, returning the keys and a ``row`` struct.

    Packing the row into a struct prevents name collisions with an operator's working columns.
    """
    packed_df = df.select(
        F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )
    return top_per_group(packed_df, list(keys), [_row_digest(df)], 1, "place").drop(
        "place"
    )


def _row_digest(df: DataFrame) -> Column:
    # Cast to string because map columns can't be hashed or ordered.
    return F.xxhash64(*(F.col("row")[name].cast("string") for name in df.columns))
