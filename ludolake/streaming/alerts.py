"""Final alerts on bursts of negative reviews, emitted as each daily window closes."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.analytics.reviews import is_negative_burst
from ludolake.functions.measures import sum_columns
from ludolake.functions.scalars import boolean, epoch_day
from ludolake.operators.lineage import materialize
from ludolake.operators.rows import drop_nulls, union_all
from ludolake.sources.batch_tables import BatchTable, KeyedTable
from ludolake.sources.tables import Namespace
from ludolake.streaming.job import StreamJob

ALERT, PROGRESS = "alert", "progress"
LATE = "late"
FUTURE = "future"
UNREADABLE = "unreadable"

# Event time advances to a day once this fraction of open-window reviews falls on or after it.
QUORUM_FRACTION = 0.05

_COUNT_COLUMNS = ("reviews_cnt", "negative_cnt")


@dataclass(frozen=True)
class _StreamProgress:
    """The stream's current event-time day and its count of consecutive future-dated reviews."""

    day: int | None = None
    stray_cnt: int = 0


class BurstAlerts(StreamJob):
    """Counts reviews per game and UTC creation date, evaluating each day once, when it closes.

    A daily window closes when event time is more than ``delay_days`` past it, and only open
    windows are kept in state. Spark's built-in watermark tracks the maximum event time, so one
    misdated review would close every window. This job instead tracks the latest day with at least
    ``quorum`` reviews, and ``QUORUM_FRACTION`` of open-window reviews, on or after it. It never
    uses processing time, so a replay produces the same alerts.

    Reviews are quarantined if their window is closed, if they are malformed, or if a gap of more
    than ``max_leap_days`` separates them from the stream's event-time progress.
    """

    name = "burst_alerts"

    def __init__(
        self,
        namespace: Namespace,
        delay_days: int = 2,
        quorum: int = 5,
        max_leap_days: int = 30,
    ):
        super().__init__(namespace)
        self._delay_days = delay_days
        self._quorum = quorum
        self._max_leap_days = max_leap_days
        counts_ddl = "gameid string, day date, reviews_cnt bigint, negative_cnt bigint"
        self.open_days = KeyedTable(
            namespace, f"{self.name}_open", counts_ddl, ["gameid", "day"]
        )
        self._events = BatchTable(
            namespace, self.name, f"kind string, {counts_ddl}, row_id string"
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select(
            "row_id",
            F.col("app_id").alias("gameid"),
            epoch_day(F.col("text_created")).alias("day"),
            F.lit(1).alias("reviews_cnt"),
            (~boolean(F.col("recommended"))).cast("int").alias("negative_cnt"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_progress = self._progress_after(batch_id - 1)
        day = F.unix_date("day")
        is_malformed = F.isnull("gameid") | F.isnull("day") | F.isnull("negative_cnt")
        is_late = day < F.lit(prev_progress.day) - self._delay_days
        batch_df = materialize(
            batch_df.withColumn(
                "kind", F.when(is_malformed, UNREADABLE).when(is_late, LATE)
            )
        )
        state_df = self.open_days.read(before=batch_id)
        progress, cutoff_day = self._advance(
            prev_progress, state_df, batch_df.filter(F.isnull("kind"))
        )

        batch_df = batch_df.withColumn(
            "kind", F.coalesce("kind", F.when(day > cutoff_day, FUTURE))
        )
        counts_df = union_all([state_df, batch_df.filter(F.isnull("kind"))])
        totals_df = counts_df.groupBy("gameid", "day").agg(
            *sum_columns(*_COUNT_COLUMNS)
        )
        is_closed = (day < F.lit(progress.day) - self._delay_days).eqNullSafe(True)
        alerts_df = totals_df.filter(is_closed & is_negative_burst()).withColumn(
            "kind", F.lit(ALERT)
        )
        progress_df = self.spark.range(1, numPartitions=1).select(
            F.lit(PROGRESS).alias("kind"),
            F.date_from_unix_date(F.lit(progress.day)).alias("day"),
            F.lit(progress.stray_cnt).alias("reviews_cnt"),
        )
        self._events.write(
            batch_id, union_all([alerts_df, drop_nulls(batch_df, "kind"), progress_df])
        )
        self.open_days.replace_groups(batch_id, totals_df.filter(~is_closed))

    def alerts(self) -> DataFrame:
        """Return the closed daily windows in which a game had a burst of negative reviews."""
        return self._events.read().filter(F.col("kind") == ALERT).drop("row_id")

    def diverted(self) -> DataFrame:
        """Return the quarantined reviews, identified by ``row_id``, with the reason in ``kind``."""
        return self._events.read().filter(F.col("kind").isin(LATE, FUTURE, UNREADABLE))

    def read(self) -> DataFrame:
        """Return alerts and quarantined review counts per game and day, labelled by ``kind``."""
        quarantined = self.diverted().groupBy("kind", "gameid", "day")
        return self.alerts().union(quarantined.agg(*sum_columns(*_COUNT_COLUMNS)))

    def _progress_after(self, batch_id: int) -> _StreamProgress:
        progress_df = self._events.batch(batch_id).filter(F.col("kind") == PROGRESS)
        return _StreamProgress(
            *progress_df.select(F.unix_date("day"), "reviews_cnt").first() or ()
        )

    def _advance(
        self, prev_progress: _StreamProgress, state_df: DataFrame, new_df: DataFrame
    ) -> tuple[_StreamProgress, int | None]:
        """Return the updated progress and the cutoff day after which reviews are future-dated."""
        reviews_df = union_all(
            [state_df, new_df.withColumn("new_cnt", F.col("reviews_cnt"))]
        )
        # Safe to collect: there is only one row per calendar day.
        daily_rows = (
            reviews_df.groupBy(F.unix_date("day"))
            .agg(*sum_columns("reviews_cnt", "new_cnt"))
            .collect()
        )
        counts = Counter({day: count for day, count, _ in daily_rows})
        # Earlier future-dated reviews count toward the quorum, so a low-volume stream can
        # advance again after a long gap.
        threshold = (
            max(self._quorum, QUORUM_FRACTION * counts.total())
            - prev_progress.stray_cnt
        )
        days_desc = sorted(counts, reverse=True)
        running_totals = zip(
            days_desc, accumulate(counts[day] for day in days_desc), strict=True
        )
        candidate_days = {
            day for day, count in running_totals if count >= threshold
        } | {prev_progress.day} - {None}
        if not candidate_days:
            return prev_progress, None

        cutoff_day = max(candidate_days)
        for day in reversed(days_desc):
            if cutoff_day < day <= cutoff_day + self._max_leap_days:
                cutoff_day = day
        new_counts = [(day, count) for day, _, count in daily_rows if count]
        all_future = all(day > cutoff_day for day, _ in new_counts)
        future_count = (
            prev_progress.stray_cnt + sum(count for _, count in new_counts)
            if all_future
            else 0
        )
        return _StreamProgress(max(candidate_days), future_count), cutoff_day
