"""Apply account erasure requests to every layer of the lakehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.concurrency import run_in_parallel
from ludolake.functions.scalars import integer
from ludolake.operators.joins import lookup
from ludolake.operators.lineage import materialize, materialize_with_total
from ludolake.plans.gold import MARKET_OVERVIEW, MART_INPUTS, MART_STAGES, MARTS, Mart
from ludolake.schemas import ERASURE_REQUESTS, RAW_TABLES
from ludolake.sources.lakehouse import LAYERS, Lakehouse
from ludolake.sources.tables import Table

# Columns that hold a player ID.
PLAYER_COLUMNS = ("playerid", "author_steamid")


def _account(column: str) -> Column:
    """Build a join key that matches IDs equal as strings or, after trimming, as integers."""
    raw_id = F.col(column).cast("string")
    return F.coalesce(integer(raw_id).cast("string"), raw_id).alias("_account")


class _ErasureRequests:
    def __init__(self, requests: DataFrame):
        self._accounts = materialize(
            requests.select(_account("playerid")).dropna().distinct()
        )

    def named(self, df: DataFrame, column: str = "playerid") -> DataFrame:
        return self._joined(df, column, "left_semi")

    def others(self, df: DataFrame, column: str = "playerid") -> DataFrame:
        return self._joined(df, column, "left_anti")

    def _joined(self, df: DataFrame, column: str, how: str) -> DataFrame:
        keyed_df = df.select("*", _account(column))
        return lookup(keyed_df, self._accounts, "_account", how).select(df.columns)


def _compute_mart(mart: Mart, read_input: Callable[[str], DataFrame]) -> DataFrame:
    return mart.compute(*map(read_input, (*mart.silver_tables, *mart.marts)))


def _refresh_marts(lake: Lakehouse, requests: _ErasureRequests) -> None:
    """Recompute the mart rows affected by the accounts' reviews from post-erasure silver data."""
    silver = {table: lake.cleaned(table) for table in MART_INPUTS}
    retained_inputs = silver | {
        t: requests.others(silver[t]) for t in ("players", "reviews_l")
    }
    # Computing a mart from only the erased reviews yields exactly the rows they affect.
    erased_inputs = silver | {
        "reviews_l": materialize(requests.named(silver["reviews_l"]).drop("review")),
        "reviews_m": silver["reviews_m"].limit(0),
    }
    erased_inputs[MARKET_OVERVIEW.name] = _compute_mart(
        MARKET_OVERVIEW, erased_inputs.get
    )

    def refresh_mart(mart: Mart) -> None:
        affected_keys, affected_count = materialize_with_total(
            _compute_mart(mart, erased_inputs.get).select(mart.subject).distinct(),
            F.count("*"),
        )

        def read_input(name: str) -> DataFrame:
            df = (
                retained_inputs[name]
                if name in retained_inputs
                else lake.gold.table(name).read()
            )
            has_key = mart.subject in df.columns
            return (
                lookup(df, affected_keys, mart.subject, "left_semi") if has_key else df
            )

        if affected_count:
            table = lake.gold.table(mart.name)
            recomputed_df = lookup(
                _compute_mart(mart, read_input),
                affected_keys,
                mart.subject,
                "left_semi",
            )
            unaffected_df = lookup(
                table.read(), affected_keys, mart.subject, "left_anti"
            )
            table.overwrite(unaffected_df.unionByName(recomputed_df))

    for stage in MART_STAGES:
        run_in_parallel(lake.spark, refresh_mart, stage)


def _find_player_tables(lake: Lakehouse) -> list[tuple[Table, str]]:
    """Return every (table or view, player ID column) pair, excluding the requests table."""
    tables = [
        namespace.table(name)
        for namespace in (getattr(lake, layer) for layer in LAYERS)
        for name in sorted(
            {*RAW_TABLES, *namespace.folder.names()} - {ERASURE_REQUESTS}
        )
    ]
    return [
        (table, column)
        for table in tables
        if table.exists()
        for column in table.read().columns
        if column in PLAYER_COLUMNS
    ]


def erase_players(lake: Lakehouse, requests: DataFrame) -> list[str]:
    """Erase every requested ``playerid`` and return the paths that still need to be deleted.

    Covers every table with a player ID column in all four layers, including quarantine tables and
    stream histories. Tables without matching rows are not rewritten. Marts are refreshed first,
    while silver can still identify their affected rows, so an interrupted erasure is safe to rerun.

    Superseded table versions still contain the erased rows. Versions written by this run are
    deleted. The library never deletes older versions or modifies adopted (external) files, so their
    paths are returned, and the erasure is complete only once the caller has handled them.
    """
    accounts = _ErasureRequests(requests)
    _refresh_marts(lake, accounts)

    def erase_rows(table: Table, column: str) -> None:
        if not table.is_view() and not accounts.named(table.read(), column).isEmpty():
            table.overwrite(accounts.others(table.read(), column))

    def purge_and_list_pending(table: Table, column: str) -> list[str]:
        has_external_rows = (
            table.is_view() and not accounts.named(table.read(), column).isEmpty()
        )
        return table.purge_superseded() + (
            table.read().inputFiles() if has_external_rows else []
        )

    tables = _find_player_tables(lake)
    run_in_parallel(lake.spark, lambda entry: erase_rows(*entry), tables)
    pending_paths = run_in_parallel(
        lake.spark, lambda entry: purge_and_list_pending(*entry), tables
    )
    pending_paths += [lake.gold.table(mart.name).purge_superseded() for mart in MARTS]
    return sorted({path for paths in pending_paths for path in paths})
