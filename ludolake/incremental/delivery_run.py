"""Load each delivered CSV file exactly once through bronze and silver into the marts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.cleaning import SILVER_RULES
from ludolake.cleaning.tables import GAME_PRICES, REVIEWS_S
from ludolake.concurrency import retry_once, run_in_parallel
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize, materialize_with_total
from ludolake.operators.rows import union_all
from ludolake.plans.gold import PLAYER_ENGAGEMENT, build_gold, engagement_is_current
from ludolake.schemas import DELIVERIES, RAW_TABLES, raw_schema
from ludolake.sources.batch_tables import BatchTable
from ludolake.sources.datasets import Source, open_source
from ludolake.sources.deliveries import (
    FILE_KEY_COLUMNS,
    parse_valid_files,
    to_table_rows,
    deduplicate_deliveries,
)
from ludolake.sources.lakehouse import Lakehouse
from ludolake.sources.monthly import resolve_target_table


class DeliveryLoader:
    """Appends raw records from well-formed files to bronze, and cleaned records to silver.

    Records that would fail a silver load are quarantined in silver ``<table>_unreadable`` with
    their file ID. A batch's files are recorded in the ``delivered_files`` ledger before loading,
    and writes to each table are idempotent per batch. Resubmitting the files of an interrupted
    batch therefore resumes it without creating duplicates.
    """

    def __init__(
        self,
        lake: Lakehouse,
        tables: Sequence[str] = RAW_TABLES,
        refresh_marts: bool = True,
    ):
        self._lake = lake
        self._tables = tables
        self._refresh_marts = refresh_marts
        self._journal = lake.journal("deliveries")
        self._ledger = BatchTable(
            lake.bronze,
            "delivered_files",
            "file_id bigint, target_table string, file_name string, digest string",
        )

    def offer(self, files_df: DataFrame) -> int:
        """Load the files that are not yet in the ledger, and return their count."""
        files_df = files_df.filter(F.col("target_table").isin(*self._tables))
        incoming_df = materialize(deduplicate_deliveries(files_df))
        batch_no = self._ledger.next_batch()
        if batch_no and not self._journal.is_finished(_load_name(batch_no - 1)):
            self._finish(batch_no - 1, files_df, incoming_df)
        new_files_df, new_file_count = materialize_with_total(
            incoming_df.join(self._ledger.read(), FILE_KEY_COLUMNS, "left_anti"),
            F.count("*"),
        )
        if new_file_count:
            self._ledger.write(batch_no, new_files_df)
            self._load(batch_no, files_df.join(new_files_df, "file_id", "left_semi"))
        return new_file_count

    def _finish(
        self, batch_no: int, files_df: DataFrame, incoming_df: DataFrame
    ) -> None:
        ledger_df = self._ledger.batch(batch_no)
        if missing := ledger_df.join(
            incoming_df, FILE_KEY_COLUMNS, "left_anti"
        ).first():
            raise LookupError(
                f"Offer {missing.file_name} again, to finish the stopped batch"
            )
        resubmitted_df = incoming_df.join(ledger_df, FILE_KEY_COLUMNS, "left_semi")
        self._load(batch_no, files_df.join(resubmitted_df, "file_id", "left_semi"))

    def _load(self, batch_no: int, files_df: DataFrame) -> None:
        lake, load_name = self._lake, _load_name(batch_no)

        def load_batch() -> None:
            records_df = materialize(
                parse_valid_files(files_df), partition_by="target_table"
            )
            engagement_was_current = self._refresh_marts and engagement_is_current(lake)
            run_in_parallel(
                lake.spark,
                lambda t: retry_once(
                    partial(self._append, t, to_table_rows(records_df, t), load_name), t
                ),
                self._tables,
            )
            if self._refresh_marts:
                changed_players_df = (
                    _get_affected_players(records_df)
                    if engagement_was_current
                    else None
                )
                refresh = partial(
                    build_gold, lake, lake.gold, changed_players=changed_players_df
                )
                retry_once(refresh, "the marts")

        self._journal.run_once(load_name, load_batch)

    def _append(self, table: str, records_df: DataFrame, load_name: str) -> None:
        rules = SILVER_RULES[table]
        if rules.can_fail_load:
            quarantine = self._lake.silver.table(f"{table}_unreadable")
            quarantine.create(records_df.schema.toNullable())
            quarantine.append_once(rules.unreadable_rows(records_df), load_name)

        loadable_df = rules.loadable_rows(records_df)
        bronze = self._lake.bronze.table(table)
        silver = resolve_target_table(self._lake.silver, table)
        bronze.create(raw_schema(table))
        bronze.append_once(loadable_df, load_name)
        silver.create(rules.schema)
        if rules is not GAME_PRICES:
            silver.append_once(rules.clean(loadable_df, keep=["file_id"]), load_name)
        elif not loadable_df.isEmpty():
            # Silver does not retain crawl dates, so recompute these games' prices from bronze.
            affected_games_df = loadable_df.select("gameid").distinct()
            raw_prices_df = lookup(
                bronze.read(), affected_games_df, "gameid", "left_semi"
            )
            unaffected_df = silver.read().join(affected_games_df, "gameid", "left_anti")
            silver.overwrite(
                unaffected_df.union(rules.clean(raw_prices_df, on_unreadable="skip"))
            )


def _get_affected_players(records_df: DataFrame) -> DataFrame:
    """Return the IDs of players for whom the records add account or review rows to silver."""
    return union_all(
        SILVER_RULES[t]
        .clean(to_table_rows(records_df, t), on_unreadable="skip")
        .select("playerid")
        for t in PLAYER_ENGAGEMENT.silver_tables
    )


def _load_name(batch_no: int) -> str:
    return f"delivery-{batch_no}"


def run_deliveries(files_df: DataFrame, catalog: str, location: str) -> int:
    """Load delivered files into the lakehouse at ``location``, creating any missing tables."""
    return DeliveryLoader(
        Lakehouse.open(files_df.sparkSession, location, catalog)
    ).offer(files_df)


def split_into_two_batches(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the files into an earlier and a later batch at the approximate median ``file_id``."""
    median_id = files_df.agg(F.percentile_approx("file_id", 0.5)).first()[0] or 0
    return files_df.filter(files_df.file_id <= median_id), files_df.filter(
        files_df.file_id > median_id
    )


def silver_append_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Return silver ``reviews_s`` after loading deliveries in two batches and replaying the second.

    The table is seeded with a null ``file_id`` column, which the loader populates for new rows.
    """
    dataset = open_source(spark, source)
    lake = Lakehouse.scratch(spark)
    table = lake.silver.table(REVIEWS_S.name)
    table.replace(
        dataset.cleaned(table.name).withColumn("file_id", F.lit(None).cast("long"))
    )
    loader = DeliveryLoader(lake, [table.name], refresh_marts=False)
    first_batch_df, second_batch_df = split_into_two_batches(dataset.raw(DELIVERIES))
    for batch_df in (first_batch_df, second_batch_df, second_batch_df):
        loader.offer(batch_df)
    return table.read()
