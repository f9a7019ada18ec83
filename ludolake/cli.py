"""Load, validate and report on a game store lakehouse. Each command runs as one scheduler job."""

from __future__ import annotations

import os
import sys
from argparse import ArgumentParser
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ludolake.cleaning import ON_UNREADABLE
from ludolake.incremental import engagement, erasure
from ludolake.incremental.delivered_changes import CurrentReviews
from ludolake.incremental.delivery_run import DeliveryLoader
from ludolake.incremental.price_history import PriceHistory
from ludolake.incremental.review_partitions import (
    DEFAULT_SLICES,
    SlicedReviews,
    backfill_reviews,
)
from ludolake.plans import bronze, catalog, federation, gold, medallion, silver, staging
from ludolake.quality import checks, repair
from ludolake.reports import REPORTS
from ludolake.schemas import DELIVERIES, ERASURE_REQUESTS, RAW_TABLES
from ludolake.session import build_session
from ludolake.sources.adopted import ExternalTable
from ludolake.sources.datasets import Dataset, open_source
from ludolake.sources.jdbc import DEFAULT_CONNECTIONS, Database
from ludolake.sources.lakehouse import LAYERS, Lakehouse
from ludolake.sources.tables import Namespace, run_script
from ludolake.streaming.aggregates import LatestPrices, LiveOverview, TrendingWindows
from ludolake.streaming.alerts import BurstAlerts
from ludolake.streaming.histories import ReviewSprees, ReviewVersions
from ludolake.streaming.job import StreamJob
from ludolake.streaming.silver_reviews import SilverReviews

PASSWORD_ENV_VAR = "LUDOLAKE_DB_PASSWORD"

STREAMS: dict[str, Callable[[Lakehouse], StreamJob]] = {
    SilverReviews.name: lambda lake: SilverReviews(lake.silver),
    ReviewVersions.name: lambda lake: ReviewVersions(lake.silver),
    LatestPrices.name: lambda lake: LatestPrices(lake.silver),
    LiveOverview.name: lambda lake: LiveOverview(lake.gold, lake),
    TrendingWindows.name: lambda lake: TrendingWindows(lake.gold),
    ReviewSprees.name: lambda lake: ReviewSprees(lake.gold),
    BurstAlerts.name: lambda lake: BurstAlerts(lake.gold),
}

Option = tuple[str, dict]
Handler = Callable[[Lakehouse, Arguments], DataFrame | int | None]

_COMMANDS: list[tuple[Handler, tuple[Option, ...]]] = []


def option(name: str, **kwargs: object) -> Option:
    return name, kwargs


def command(*options: Option) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand. It may return a DataFrame to show, or an exit code."""

    def decorator(handler: Handler) -> Handler:
        _COMMANDS.append((handler, options))
        return handler

    return decorator


def pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


APPEND_OPTION = option(
    "--append", action="store_true", help="add to the tables instead of replacing"
)
CONNECTIONS_OPTION = option("--connections", type=int, default=DEFAULT_CONNECTIONS)
EXPORTS_OPTION = option(
    "--exports", help="read this folder of Parquet exports instead of the lakehouse"
)
NEW_ROWS_OPTION = option(
    "exports", help="folder of Parquet exports that holds the new rows"
)


def _resolve_source(lake: Lakehouse, args: Arguments) -> Dataset:
    return open_source(lake.spark, args.exports or lake)


@command(option("--script", type=Path, help="SQL statements to run afterwards"))
def init_staging(lake: Lakehouse, args: Arguments) -> None:
    """Create the staging schema and its tables if they do not exist."""
    staging.create_staging(lake.staging)
    if args.script:
        run_script(lake.spark, args.script.read_text())


@command(option("table"), option("path"))
def load_csv(lake: Lakehouse, args: Arguments) -> None:
    """Overwrite a staging table with a CSV export."""
    staging.refresh_table(lake.staging.table(args.table), args.path)


@command(NEW_ROWS_OPTION)
def load_deliveries(lake: Lakehouse, args: Arguments) -> None:
    """Load records from well-formed delivery files into staging."""
    staging.load_deliveries(_resolve_source(lake, args).raw(DELIVERIES), lake.staging)


@command(
    option("url"),
    option("source_table"),
    option("target_table"),
    option("--user"),
    option("--password", help=f"default: the environment variable {PASSWORD_ENV_VAR}"),
    option("--catalog"),
    option("--namespace"),
    option("--drop-first", action="store_true"),
    CONNECTIONS_OPTION,
)
def copy_table(lake: Lakehouse, args: Arguments) -> None:
    """Copy one database table unchanged to bronze, or to another namespace."""
    database = Database(
        args.url, args.user, args.password or os.environ.get(PASSWORD_ENV_VAR)
    )
    name = args.namespace or lake.bronze.name
    location = (
        lake.bronze.location if name == lake.bronze.name else f"{lake.location}/{name}"
    )
    namespace = Namespace(
        lake.spark, name, location, args.catalog or lake.bronze.catalog
    )
    bronze.copy_table(
        database,
        args.source_table,
        namespace.table(args.target_table),
        drop_first=args.drop_first,
        connections=args.connections,
    )


@command(
    option(
        "--database",
        default=federation.OPERATIONAL_CATALOG,
        help="name of a JDBC catalog",
    ),
    option("--schema"),
    CONNECTIONS_OPTION,
)
def load_bronze(lake: Lakehouse, args: Arguments) -> None:
    """Copy the eight tables of the operational database to bronze."""
    database = Database.from_catalog(lake.spark, args.database)
    bronze.load_from_database(
        database, lake.bronze, source_schema=args.schema, connections=args.connections
    )


@command(option("--definition", type=Path, help="TOML file of checks"), EXPORTS_OPTION)
def check(lake: Lakehouse, args: Arguments) -> int:
    """Run the configured data quality checks, and exit with 1 if any fails."""
    config = checks.standard_checks()
    if args.definition:
        config = checks.parse_checks(args.definition.read_text())
    source, results = _resolve_source(lake, args), []
    if config.duplicates:
        results += checks.bronze_duplicate_check(lake.spark, source, config).collect()
    if config.values:
        results += checks.bronze_value_checks(lake.spark, source, config).collect()
    for result in results:
        table, column, *_, passed = result
        metrics = ", ".join(
            f"{key} {value}" for key, value in list(result.asDict().items())[2:-1]
        )
        print(f"{'passed' if passed else 'FAILED'}: {table}.{column} ({metrics})")
    return 0 if all(result.passed for result in results) else 1


@command(
    option("--tables", nargs="+", choices=RAW_TABLES, default=RAW_TABLES),
    option("--on-unreadable", choices=ON_UNREADABLE, default="fail"),
    APPEND_OPTION,
    EXPORTS_OPTION,
)
def build_silver(lake: Lakehouse, args: Arguments) -> None:
    """Clean the bronze data and write the silver tables."""
    source = _resolve_source(lake, args)
    silver.build_silver(
        source,
        lake.silver,
        args.tables,
        append=args.append,
        on_unreadable=args.on_unreadable,
    )


@command(
    APPEND_OPTION,
    option(
        "--collapse-names",
        action="store_true",
        help="overview: ignore spacing inside names",
    ),
    option(
        "--reviews-m-unit",
        choices=["minutes", "hours"],
        default="minutes",
        help="overview",
    ),
    option(
        "--dedupe-games", action="store_true", help="overview: one listing per game"
    ),
)
def build_gold(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Build the four marts from silver, and show their data dictionary."""
    gold.build_gold(
        lake,
        lake.gold,
        append=args.append,
        collapse_names=args.collapse_names,
        reviews_m_unit=args.reviews_m_unit,
        dedupe_games=args.dedupe_games,
    )
    return gold.data_dictionary(lake.gold)


@command(
    option("csv_folder"),
    option("--run-id", help="give the same id again to resume"),
    option(
        "--file",
        action="append",
        type=pair,
        metavar="TABLE=PATH",
        help="default: TABLE.csv",
    ),
)
def run(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Run the full pipeline, from the CSV exports to the marts."""
    medallion.run_from_csv(lake, args.csv_folder, args.run_id, dict(args.file or ()))
    return medallion.stored_row_counts(lake)


@command(
    option("run_id", help="slices that this run has finished are skipped"),
    option("--slice", type=int, help="default: all that are missing"),
    option("--slice-count", type=int, default=DEFAULT_SLICES),
    EXPORTS_OPTION,
)
def load_slices(lake: Lakehouse, args: Arguments) -> None:
    """Load the large review dataset in separately committed slices."""
    raw_df = _resolve_source(lake, args).raw("reviews_l")
    reviews = SlicedReviews(lake.silver, lake.journal(args.run_id), args.slice_count)
    if args.slice is None:
        reviews.load_missing(raw_df)
    else:
        reviews.load_slice(raw_df, args.slice)


@command(
    option("first", type=month, help="like 2023-01"),
    option("last", type=month),
    EXPORTS_OPTION,
)
def backfill(lake: Lakehouse, args: Arguments) -> None:
    """Backfill silver reviews_l for a range of months."""
    raw_df = _resolve_source(lake, args).raw("reviews_l")
    backfill_reviews(lake.silver, raw_df, args.first, args.last)


@command(
    NEW_ROWS_OPTION,
    option("--tables", nargs="+", choices=RAW_TABLES, default=RAW_TABLES),
    option("--refresh-marts", action="store_true"),
)
def append_deliveries(lake: Lakehouse, args: Arguments) -> None:
    """Append unprocessed delivery files to bronze and silver."""
    loader = DeliveryLoader(lake, args.tables, args.refresh_marts)
    print(f"{loader.offer(_resolve_source(lake, args).raw(DELIVERIES))} new files")


@command(NEW_ROWS_OPTION)
def merge_reviews(lake: Lakehouse, args: Arguments) -> None:
    """Upsert new and edited reviews from delivery files into the current reviews table."""
    reviews = CurrentReviews(lake.silver)
    reviews.start_from(lake.raw("reviews_l"))
    reviews.merge(_resolve_source(lake, args).raw(DELIVERIES))


@command(NEW_ROWS_OPTION)
def merge_prices(lake: Lakehouse, args: Arguments) -> None:
    """Merge crawled prices into the price history."""
    PriceHistory(lake.silver).merge(_resolve_source(lake, args).raw("game_prices"))


@command(NEW_ROWS_OPTION, option("batch_no", type=int))
def refresh_engagement(lake: Lakehouse, args: Arguments) -> None:
    """Add a numbered batch of new reviews to silver and to the engagement mart."""
    engagement.refresh_engagement(
        lake, args.batch_no, _resolve_source(lake, args).cleaned("reviews_l")
    )


@command(NEW_ROWS_OPTION)
def erase_players(lake: Lakehouse, args: Arguments) -> int:
    """Erase the requested accounts; list stale folders pending deletion, and exit with 1 if any."""
    stale_folders = erasure.erase_players(
        lake, _resolve_source(lake, args).raw(ERASURE_REQUESTS)
    )
    for folder in stale_folders:
        print(folder)
    return 1 if stale_folders else 0


@command()
def repair_silver(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Reconcile silver against cleaned bronze data, and reload the tables that differ."""
    return repair.repair_silver(lake, lake.silver)


@command(option("layer", choices=LAYERS), option("table"), option("folders", nargs="+"))
def register(lake: Lakehouse, args: Arguments) -> None:
    """Register folders of Parquet files as an external table, without copying them."""
    table = ExternalTable(getattr(lake, args.layer), args.table)
    for folder in args.folders:
        table.add_folder(folder)


@command(option("schema"), option("table"), option("country"))
def lookup(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Show a table's rows filtered by country."""
    return catalog.lookup_by_country(lake.spark, args.schema, args.table, args.country)


@command(
    option(
        "--database",
        default=federation.OPERATIONAL_CATALOG,
        help="name of a JDBC catalog",
    ),
    option("--players-table", default="players"),
    EXPORTS_OPTION,
)
def country_feedback(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Report reviews per country, with accounts read live from the database."""
    source = _resolve_source(lake, args)
    return federation.country_feedback(
        lake.spark, source, args.database, args.players_table
    )


@command(
    option("mart", choices=[mart.name for mart in gold.MARTS]),
    option(
        "--database", default=federation.SERVING_CATALOG, help="name of a JDBC catalog"
    ),
)
def publish(lake: Lakehouse, args: Arguments) -> None:
    """Publish a mart to the serving database, replacing the previous version."""
    database = Database.from_catalog(lake.spark, args.database)
    federation.publish_mart(lake.gold.table(args.mart), database)


@command(
    option("name", choices=REPORTS),
    option(
        "--save",
        action="store_true",
        help="store the result as a gold table of that name",
    ),
    EXPORTS_OPTION,
)
def report(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Run a report, an audit or a model."""
    report_df = REPORTS[args.name](lake.spark, _resolve_source(lake, args))
    if not args.save:
        return report_df
    target = lake.gold.table(args.name)
    target.replace(report_df)
    return target.read()


@command(
    option("name", choices=STREAMS),
    option("folder", help="where Parquet files arrive"),
    option("--files-per-batch", type=int),
    option("--interval", help="like '1 minute'; default: stop when all files are done"),
)
def stream(lake: Lakehouse, args: Arguments) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    job = STREAMS[args.name](lake)
    query = job.start(
        args.folder, files_per_batch=args.files_per_batch, interval=args.interval
    )
    query.awaitTermination()


@command()
def list_superseded(lake: Lakehouse, args: Arguments) -> None:
    """List the folders of superseded table versions, which a retention job may delete."""
    for layer in LAYERS:
        for folder in getattr(lake, layer).superseded_folders():
            print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ludolake", description=__doc__)
    parser.add_argument("--warehouse", required=True, help="location of the lakehouse")
    parser.add_argument("--conf", action="append", type=pair, metavar="KEY=VALUE")
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 2 if a required file, table or database is missing."""
    args = _build_parser().parse_args(argv)
    spark = build_session(settings=dict(args.conf or ()))
    try:
        result = args.handler(Lakehouse.open(spark, args.warehouse), args)
    except (
        AnalysisException,
        FileNotFoundError,
        NotADirectoryError,
        LookupError,
    ) as error:
        print(f"ludolake: {error}", file=sys.stderr)
        return 2
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=80)
        return 0
    return result or 0
