"""Bronze audits: duplicate keys, referential integrity, column profiles and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.measures import month_start, total
from ludolake.functions.scalars import SECONDS_PER_DAY, epoch, epoch_to_utc_date
from ludolake.functions.text import arrival_order
from ludolake.operators.ordered import running_max
from ludolake.operators.rows import explode_non_null, literal_rows, union_all
from ludolake.quality.reconcile import cells
from ludolake.schemas import RAW_TABLES
from ludolake.sources.datasets import Dataset, Source, open_source

NATURAL_KEYS = {
    "games_list": ("gameid",),
    "players": ("playerid",),
    "game_prices": ("gameid", "date_acquired"),
    "purchased_games": ("playerid",),
    "reviews_s": ("reviewid",),
    "reviews_m": ("username", "game_name"),
    "games_description": ("name",),
    "reviews_l": ("review_id",),
}

# Foreign keys as (child table, column, parent table). Each references the parent's natural key.
REFERENCES = (
    ("game_prices", "gameid", "games_list"),
    ("purchased_games", "library", "games_list"),
    ("reviews_s", "gameid", "games_list"),
    ("reviews_l", "app_id", "games_list"),
    ("purchased_games", "playerid", "players"),
    ("reviews_s", "playerid", "players"),
    ("reviews_l", "author_steamid", "players"),
)


def _keys_and_fingerprints(df: DataFrame, table: str) -> DataFrame:
    # xxhash64 skips nulls, so add null flags to distinguish rows that differ only in null position.
    hash_inputs = ", ".join(
        f"`{c}`, `{c}` IS NULL" for c in df.columns if c != "row_id"
    )
    return df.select(
        F.lit(table).alias("table_name"),
        F.array(*NATURAL_KEYS[table]).alias("key"),
        F.expr(f"xxhash64({hash_inputs})").alias("fingerprint"),
    )


def key_duplicate_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate natural keys, and keys with conflicting rows, for each table.

    Rows are compared by a 64-bit hash, so only the keys and three aggregates are shuffled.
    """
    bronze = open_source(spark, source)
    has_key = F.size(F.array_compact("key")) == F.size("key")
    audit_df = (
        union_all(
            _keys_and_fingerprints(bronze.raw(table), table) for table in RAW_TABLES
        )
        .groupBy("table_name", "key")
        .agg(
            F.count("*").alias("rows"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("conflicts"),
        )
        .withColumn("has_key", has_key)
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_cnt"),
            F.sum(F.when(~F.col("has_key"), F.col("rows"))).alias("null_key_rows"),
            F.count_if(F.col("has_key") & (F.col("rows") > 1)).alias("duplicate_keys"),
            F.sum(F.when(F.col("has_key"), F.col("rows") - 1)).alias("surplus_rows"),
            F.count_if(F.col("has_key") & F.col("conflicts")).alias("conflicting_keys"),
        )
    )
    tables_df = literal_rows(
        spark, [(table,) for table in RAW_TABLES], "table_name string"
    )
    return tables_df.join(audit_df, "table_name", "left").fillna(0)


def _referenced_ids(dataset: Dataset, table: str, column: str) -> DataFrame:
    if column == "library":
        return explode_non_null(dataset.cleaned(table), column, "id")
    return (
        dataset.raw(table)
        .select(F.col(column).alias("id"))
        .filter(F.col("id").isNotNull())
    )


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values in each foreign key column that have no matching game or player."""
    dataset = open_source(spark, source)
    foreign_keys_df = union_all(
        _referenced_ids(dataset, table, column).select(
            F.lit(reference_id).alias("reference"), F.lit(parent).alias("parent"), "id"
        )
        for reference_id, (table, column, parent) in enumerate(REFERENCES)
    )
    parent_keys_df = union_all(
        dataset.raw(parent).select(
            F.lit(parent).alias("parent"),
            F.col(NATURAL_KEYS[parent][0]).alias("id"),
            F.lit(True).alias("known"),
        )
        for parent in sorted({parent for _, _, parent in REFERENCES})
    )
    is_orphan = F.isnull("known")
    audit_df = (
        foreign_keys_df.groupBy("reference", "parent", "id")
        .count()
        .join(parent_keys_df.distinct(), ["parent", "id"], "left")
        .groupBy("reference")
        .agg(
            F.sum("count").alias("reference_cnt"),
            total(F.when(is_orphan, F.col("count"))).alias("orphan_cnt"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )
    references_df = literal_rows(
        spark,
        (
            (reference_id, table, column)
            for reference_id, (table, column, _) in enumerate(REFERENCES)
        ),
        "reference int, table_name string, column_name string",
    )
    return references_df.join(audit_df, "reference", "left").drop("reference").fillna(0)


def bronze_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each column: null count, exact distinct count, max length and most frequent value."""
    bronze = open_source(spark, source)
    columns_df, values_df = cells({table: bronze.raw(table) for table in RAW_TABLES})
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    profiles_df = (
        values_df.groupBy("column_id", "value")
        .count()
        .groupBy("column_id")
        .agg(
            F.sum(count).alias("row_cnt"),
            F.sum(F.when(value.isNull(), count)).alias("null_cnt"),
            F.count(value).alias("distinct_cnt"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_cnt"),
        )
    )
    return (
        columns_df.join(profiles_df, "column_id", "left")
        .drop("column_id")
        .fillna(0, ["row_cnt", "null_cnt", "distinct_cnt", "top_cnt"])
    )


def late_review_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report, per month, how far reviews lag the update-time high-water mark on arrival.

    Use this to size the lookback window of an incremental load.
    """
    updates_df = (
        open_source(spark, source)
        .raw("reviews_l")
        .select("row_id", epoch(F.col("text_updated")).alias("updated"))
        .filter(F.col("updated").isNotNull())
    )
    delay = F.col("newest") - F.col("updated")
    return (
        running_max(updates_df, arrival_order(), "updated", "newest")
        .groupBy(month_start(epoch_to_utc_date(F.col("updated"))).alias("month_start"))
        .agg(
            F.count("*").alias("row_cnt"),
            F.count_if(delay > SECONDS_PER_DAY).alias("over_day_cnt"),
            F.count_if(delay > 7 * SECONDS_PER_DAY).alias("over_week_cnt"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
