"""Load the large review dataset incrementally, by hash slice or by month."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.cleaning.tables import REVIEWS_L
from ludolake.functions.measures import month_start, recommendation_counts
from ludolake.functions.scalars import epoch_day, hash_bucket
from ludolake.sources.datasets import Source, open_source
from ludolake.sources.journal import Journal
from ludolake.sources.lakehouse import Lakehouse
from ludolake.sources.monthly import MonthlyTable, resolve_target_table
from ludolake.sources.tables import Namespace

DEFAULT_SLICES = 4


class SlicedReviews:
    """Loads silver ``reviews_l`` in hash slices, committing each one separately.

    The first slice committed in a run overwrites the table.
    """

    def __init__(
        self, silver: Namespace, journal: Journal, slice_count: int = DEFAULT_SLICES
    ):
        self.table = resolve_target_table(silver, REVIEWS_L.name)
        self._journal = journal
        self._slice_count = slice_count

    def load_slice(self, raw_df: DataFrame, slice_no: int) -> None:
        """Clean and commit one slice, unless the journal marks it as finished."""
        if not 0 <= slice_no < self._slice_count:
            raise ValueError(f"There is no slice {slice_no} among {self._slice_count}")
        prefix = f"{self.table.name}.slice-"
        suffix = f"-of-{self._slice_count}"
        started_steps = [
            step for step in self._journal.steps() if step.startswith(prefix)
        ]
        if not all(step.endswith(suffix) for step in started_steps):
            raise ValueError(
                "This run began with another slice count; its slices would overlap"
            )

        in_slice = hash_bucket(F.col("text_created"), self._slice_count) == slice_no
        cleaned_df = REVIEWS_L.clean(raw_df.filter(in_slice))
        if any(map(self._journal.is_finished, started_steps)):
            load_id = f"slice-{slice_no}-{self._journal.run_id}"
            commit = partial(self.table.append_once, cleaned_df, load_id)
        else:
            commit = partial(self.table.load, cleaned_df, REVIEWS_L.schema)
        self._journal.run_once(f"{prefix}{slice_no}{suffix}", commit)

    def load_missing(self, raw_df: DataFrame) -> None:
        """Load all unfinished slices in order."""
        for slice_no in range(self._slice_count):
            self.load_slice(raw_df, slice_no)


def silver_reviews_l_sliced(
    spark: SparkSession, source: Source, stop_after: int = 1
) -> DataFrame:
    """Load slices through ``stop_after``, resume with the rest, and aggregate by slice and game."""
    raw_df = open_source(spark, source).raw("reviews_l")
    lake = Lakehouse.scratch(spark)
    initial_loader = SlicedReviews(lake.silver, lake.journal("slices"))
    for slice_no in range(stop_after + 1):
        initial_loader.load_slice(raw_df, slice_no)

    resumed_loader = SlicedReviews(lake.silver, lake.journal("slices"))
    resumed_loader.load_missing(raw_df)
    # Appended files are prefixed with their load ID; all other files belong to the first slice.
    file_slice_no = F.regexp_extract(
        F.input_file_name(), r"/slice-(\d+)-[^/]*$", 1
    ).try_cast("int")
    return (
        resumed_loader.table.read()
        .withColumn("slice_no", F.coalesce(file_slice_no, F.lit(0)))
        .groupBy("slice_no", "gameid")
        .agg(
            *recommendation_counts(),
            F.min("posted_date").alias("first_date"),
            F.max("posted_date").alias("last_date"),
        )
    )


def months_between(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month from ``start_date`` to ``end_date``, inclusive."""
    start, end = (day.year * 12 + day.month - 1 for day in (start_date, end_date))
    if start > end:
        raise ValueError(f"The month of {start_date} is after that of {end_date}")
    return [date(index // 12, index % 12 + 1, 1) for index in range(start, end + 1)]


def backfill_reviews(
    silver: Namespace, raw_df: DataFrame, start_date: date, end_date: date
) -> None:
    """Overwrite the monthly partitions of silver ``reviews_l`` from ``start_date`` to ``end_date``.

    Partitions are replaced regardless of which load wrote them. Other months' files are untouched,
    except that the first backfill of an unpartitioned table rewrites it partitioned by month.
    """
    months = months_between(start_date, end_date)
    review_month = month_start(epoch_day(F.col("text_created")))
    cleaned_df = REVIEWS_L.clean(
        raw_df.filter(review_month.between(months[0], months[-1])), on_unreadable="skip"
    )
    table = MonthlyTable(silver, REVIEWS_L.name)
    if not table.is_divided():
        table.replace(table.read() if table.exists() else cleaned_df.limit(0))
    table.replace_partitions(cleaned_df, months)
