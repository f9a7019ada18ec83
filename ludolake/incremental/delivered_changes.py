"""Apply changes from delivered CSV files to existing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.analytics.entities import get_latest_review_versions
from ludolake.cleaning import SILVER_RULES
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize
from ludolake.operators.rows import explode_non_null, latest_per_key, union_all
from ludolake.operators.sequences import build_validity_intervals
from ludolake.plans.marts import player_countries
from ludolake.schemas import DELIVERIES, PLAYER_UPDATES
from ludolake.sources.batch_tables import KeyedTable
from ludolake.sources.datasets import Source, open_source
from ludolake.sources.deliveries import parse_table_deliveries
from ludolake.sources.lakehouse import Lakehouse
from ludolake.sources.tables import Namespace

_INITIAL_BATCH_NO = 0


class CurrentReviews:
    """A table with the current version of each review, and the ``outcome`` of its last merge."""

    _COLUMNS = ("review_id", "app_id", "author_steamid", "recommended", "review")

    def __init__(self, silver: Namespace):
        string_columns = ", ".join(f"{column} string" for column in self._COLUMNS)
        schema = f"{string_columns}, updated_epoch bigint, outcome string"
        self.table = KeyedTable(silver, "current_reviews", schema, ["review_id"])

    def start_from(self, raw_reviews_df: DataFrame) -> None:
        """Seed the table with the export's latest review versions, unless already initialized."""
        if not self.table.batches():
            initial_df = get_latest_review_versions(raw_reviews_df).withColumn(
                "outcome", F.lit("unchanged")
            )
            self.table.upsert(_INITIAL_BATCH_NO, initial_df)

    def merge(self, files_df: DataFrame) -> None:
        """Upsert delivered reviews, updating existing ones only with a strictly newer version."""
        changes_df = get_latest_review_versions(
            parse_table_deliveries(files_df, "reviews_l"),
            [F.col("file_id"), F.col("record_no")],
        )
        existing_df = self.table.read().select(
            "review_id", F.col("updated_epoch").alias("stored_epoch")
        )
        outcome = F.when(F.isnull("stored_epoch"), "inserted").when(
            F.col("updated_epoch") > F.col("stored_epoch"), "updated"
        )
        upserts_df = (
            changes_df.join(existing_df, "review_id", "left")
            .withColumn("outcome", outcome)
            .filter(F.col("outcome").isNotNull())
        )
        self.table.upsert(self.table.next_batch(), upserts_df)


def reviews_upsert_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the delivered reviews and return the current version of each review."""
    dataset = open_source(spark, source)
    reviews = CurrentReviews(Lakehouse.for_results_of(spark, source).silver)
    reviews.start_from(dataset.raw("reviews_l"))
    reviews.merge(dataset.raw(DELIVERIES))
    return reviews.table.read()


def library_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return games added or removed between each player's stored and latest delivered library."""
    dataset = open_source(spark, source)
    arrival_cols = ["file_id", "record_no"]
    delivered_df = SILVER_RULES["purchased_games"].clean(
        parse_table_deliveries(dataset.raw(DELIVERIES), "purchased_games"),
        on_unreadable="skip",
        keep=arrival_cols,
    )
    latest_df = materialize(latest_per_key(delivered_df, ["playerid"], arrival_cols))
    existing_df = lookup(
        dataset.cleaned("purchased_games"),
        latest_df.select("playerid", "file_id"),
        "playerid",
    )
    combined_df = union_all(
        explode_non_null(
            df,
            "library",
            "gameid",
            "playerid",
            "file_id",
            F.lit(is_new).alias("is_new"),
        )
        for df, is_new in ((existing_df, False), (latest_df, True))
    )
    change_type = F.when(F.min("is_new"), "added").when(~F.max("is_new"), "removed")
    return (
        combined_df.groupBy("playerid", "gameid", "file_id")
        .agg(change_type.alias("change_type"))
        .filter(F.col("change_type").isNotNull())
        .select("playerid", "gameid", "change_type", "file_id")
    )


def player_country_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each player's country from deliveries and updates.

    ``valid_from`` is null for the initial stored country. ``valid_to`` is exclusive, and null for
    the current country. The latest record per day by event time is kept, even if it arrived late.
    Delivered records use their file's delivery time, and updates take precedence on ties.
    """
    dataset = open_source(spark, source)
    arrival_cols = ["file_id", "record_no"]
    files_df = dataset.raw(DELIVERIES)
    rules = SILVER_RULES["players"]
    delivered_df = lookup(
        rules.clean(parse_table_deliveries(files_df, "players"), keep=arrival_cols),
        files_df.select("file_id", F.col("delivered_at").alias("observed_at")),
        "file_id",
    )
    updates_df = rules.clean(
        dataset.raw(PLAYER_UPDATES), keep=["update_id", "observed_at"]
    )
    observations_df = union_all([delivered_df, updates_df]).withColumn(
        "day", F.to_date("observed_at")
    )
    latest_per_day_df = latest_per_key(
        observations_df,
        ["playerid", "day"],
        ["observed_at", "update_id", *arrival_cols],
    )
    daily_df = union_all(
        [player_countries(dataset.cleaned("players")), latest_per_day_df]
    )
    return build_validity_intervals(daily_df, "playerid", "day", "country").drop(
        "observed_days"
    )
