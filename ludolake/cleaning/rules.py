"""Declarative cleaning rules.

Each table's rules are defined once. The silver load, rejected-row reporting, delivery validation
and streaming jobs all share that definition, so they stay consistent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import cached_property, reduce
from operator import and_
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludolake.operators.joins import lookup
from ludolake.operators.rows import latest_per_key

ColumnParser = Callable[[Column], Column]

# How a load handles an unparseable value: fail, skip the row, or write a null.
OnUnreadable = Literal["fail", "skip", "null"]
ON_UNREADABLE: tuple[str, ...] = get_args(OnUnreadable)


class Outcome(StrEnum):
    """Validation outcome of a raw row. Members are listed in order of precedence."""

    MISSING_VALUE = "missing_value"
    BAD_LIST = "bad_list"
    BAD_DATE = "bad_date"
    BAD_VOTES = "bad_votes"
    BAD_VERDICT = "bad_verdict"
    NOT_LATEST = "not_latest"
    UNREADABLE = "unreadable"
    PASSED = "passed"


@dataclass(frozen=True)
class Field:
    """A silver column and how to parse it from a raw column.

    ``read`` returns null for unparseable input, in which case the row gets the outcome
    ``otherwise``: ``UNREADABLE`` fails the load, ``PASSED`` keeps the row with a null, and any
    other outcome drops the row. Use ``MISSING_VALUE`` for a parser that accepts any string.
    """

    name: str
    data_type: str = "string"
    read: ColumnParser | None = None
    otherwise: Outcome = Outcome.UNREADABLE
    source: str | None = None

    @property
    def raw_name(self) -> str:
        return self.source or self.name

    @cached_property
    def value(self) -> Column:
        raw_column = F.col(self.raw_name)
        return self.read(raw_column) if self.read else raw_column

    @property
    def can_fail_load(self) -> bool:
        return self.read is not None and self.otherwise is Outcome.UNREADABLE


@dataclass(frozen=True)
class RowFilter:
    """A filter that drops rows where ``read`` returns null, without producing an output column."""

    raw_name: str
    read: ColumnParser
    otherwise: Outcome

    @cached_property
    def value(self) -> Column:
        return self.read(F.col(self.raw_name))


def _all(checks: Iterable[Column]) -> Column:
    return reduce(and_, checks, F.lit(True))


def _first_failure_outcome(checks: dict[Outcome, Column]) -> Column:
    failures = [
        F.when(~checks[outcome], outcome.value)
        for outcome in Outcome
        if outcome in checks
    ]
    return F.coalesce(*failures, F.lit(Outcome.PASSED.value))


@dataclass(frozen=True)
class TableRules:
    """Cleaning rules for a table whose rows are validated independently."""

    name: str
    fields: Sequence[Field]
    screens: Sequence[RowFilter] = ()

    @cached_property
    def schema(self) -> StructType:
        """The declared schema of the silver table."""
        return StructType.fromDDL(
            ", ".join(f"{f.name} {f.data_type}" for f in self.fields)
        )

    def clean(
        self,
        raw_df: DataFrame,
        *,
        on_unreadable: OnUnreadable = "fail",
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Convert ``raw_df`` to silver rows, prepending the raw columns listed in ``keep``.

        By default, writing the result fails on an unparseable value. Rows dropped by other rules
        never cause a failure.
        """
        if on_unreadable not in ON_UNREADABLE:
            raise ValueError(f"on_unreadable must be one of {ON_UNREADABLE}")
        filtered_df = self._surviving(raw_df)
        if on_unreadable == "skip":
            filtered_df = filtered_df.filter(self._readable)
        return filtered_df.select(
            *keep, *(self._strict if on_unreadable == "fail" else self._lenient)
        )

    def judge(self, raw_df: DataFrame) -> DataFrame:
        """Add a validation ``outcome`` to every raw row, without failing on invalid values."""
        return raw_df.withColumn("outcome", _first_failure_outcome(self._tests))

    def unreadable_rows(self, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows that would fail the load, validating each row independently."""
        return raw_df.filter(~self._readable & self._kept)

    def loadable_rows(self, raw_df: DataFrame) -> DataFrame:
        """Return all raw rows except ``unreadable_rows``, including those cleaning will drop."""
        return raw_df.filter(self._readable | ~self._kept)

    def unreadable_values(self, raw_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return a row with ``column_name`` and ``raw_value`` per value that would fail the load."""
        field_checks = [
            F.struct(
                F.lit(field.raw_name).alias("column_name"),
                F.col(field.raw_name).alias("raw_value"),
                field.value.isNull().alias("fails"),
            )
            for field in self.fields
            if field.can_fail_load
        ]
        values_df = self.unreadable_rows(raw_df).select(
            *keep, F.inline(F.array(*field_checks))
        )
        return values_df.filter("fails").drop("fails")

    @property
    def can_fail_load(self) -> bool:
        return any(field.can_fail_load for field in self.fields)

    def _surviving(self, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows that are not dropped by any rule."""
        return raw_df.filter(self._kept)

    @cached_property
    def _tests(self) -> dict[Outcome, Column]:
        """Map each failure outcome to the condition a row must satisfy to avoid it."""
        rules = [
            r
            for r in (*self.fields, *self.screens)
            if r.otherwise is not Outcome.PASSED
        ]
        checks = {
            Outcome.MISSING_VALUE: _all(F.col(r.raw_name).isNotNull() for r in rules)
        }
        for outcome in Outcome:
            if values := [r.value for r in rules if r.read and r.otherwise is outcome]:
                checks.setdefault(outcome, _all(value.isNotNull() for value in values))
        return checks

    @cached_property
    def _kept(self) -> Column:
        return _all(
            check
            for outcome, check in self._tests.items()
            if outcome is not Outcome.UNREADABLE
        )

    @property
    def _readable(self) -> Column:
        return self._tests.get(Outcome.UNREADABLE, F.lit(True))

    @cached_property
    def _lenient(self) -> list[Column]:
        return [field.value.alias(field.name) for field in self.fields]

    @cached_property
    def _strict(self) -> list[Column]:
        return [self._value_or_error(field).alias(field.name) for field in self.fields]

    def _value_or_error(self, field: Field) -> Column:
        if not field.can_fail_load:
            return field.value
        message = F.concat(
            F.lit(f"Unreadable {self.name}.{field.raw_name}: "), field.raw_name
        )
        return F.coalesce(field.value, F.raise_error(message))


class LatestPriceRules(TableRules):
    """Cleaning rules for the price table, keeping only each game's latest crawl date.

    Expects two fields (game ID and price) and one row filter that parses the crawl date.
    """

    def judge(self, raw_df: DataFrame) -> DataFrame:
        game_field, _ = self.fields
        (date_filter,) = self.screens
        latest_dates = (
            raw_df.filter(self._kept)
            .groupBy(game_field.raw_name)
            .agg(F.max(date_filter.value).alias("latest"))
        )
        checks = {
            **self._tests,
            Outcome.NOT_LATEST: date_filter.value == F.col("latest"),
        }
        return lookup(raw_df, latest_dates, game_field.raw_name, "left").select(
            *raw_df.columns, _first_failure_outcome(checks).alias("outcome")
        )

    def _surviving(self, raw_df: DataFrame) -> DataFrame:
        game_field, price_field = self.fields
        (date_filter,) = self.screens
        # Rank an unparseable price highest within its date, so that deduplication cannot hide it.
        order_by = [
            date_filter.value,
            F.coalesce(price_field.value, F.lit(float("inf"))),
        ]
        return latest_per_key(
            raw_df.filter(self._kept), [game_field.raw_name], order_by
        )
