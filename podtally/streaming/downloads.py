"""Streaming jobs that upsert downloads continuously or emit final results once per window."""

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter

from podtally.functions.times import utc_day
from podtally.jobs.merge import DownloadTable
from podtally.operators.downloads import (
    request_group_aggregates,
    as_labelled_records,
    filter_valid_timestamps,
)
from podtally.operators.players import RuleList
from podtally.schemas import DOWNLOAD_FIELDS, DOWNLOAD_KEY
from podtally.sources.batch_log import BatchLog
from podtally.sources.folders import Location
from podtally.streaming.windows import (
    WINDOW_COLUMNS,
    WindowedJob,
    assign_windows,
    is_late,
)

# Sentinel in Unix seconds, later than any timestamp with a four-digit year.
_END_OF_FEED = 2**38


class DownloadStream(WindowedJob):
    """Maintains a table with one download record per listener, episode and 24-hour window.

    Each micro-batch merges its request groups into the table, so open windows are included. The
    table is the only state, so leaving ``allowed_lateness`` at ``None`` adds no cost.
    """

    @cached_property
    def _table(self) -> DownloadTable:
        return DownloadTable(self.spark, f"{self.folder}/downloads")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        on_time = stream
        if self._allowed_lateness is not None:
            on_time = filter_valid_timestamps(stream).filter(
                ~is_late(self._offset, self._allowed_lateness)
            )
        return self._query("downloads", stream, on_time, self._merge)

    def result(self) -> DataFrame:
        return self._table.downloads().drop("counted_at")

    def _merge(self, events: DataFrame, batch_id: int) -> None:
        self._table.merge_events(events, batch_id, self._rules, self._offset)


class ClosedWindowStream(WindowedJob):
    """Emits each window once, when delivery time is ``allowed_lateness`` seconds past its end.

    The window's state is then evicted. Late events go to ``<folder>/late`` and do not affect the
    result. Output is append-only, so this is the cheapest way to count a stream.
    """

    outcome_columns: str

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleList,
        offset: int | None = 0,
        allowed_lateness: int = 0,
    ):
        super().__init__(spark, folder, rules, offset, allowed_lateness)
        self._closed = BatchLog(spark, f"{folder}/closed", self.outcome_columns)
        self._clock = Location(spark, folder) / "clock"

    @abstractmethod
    def outcome(self, groups: DataFrame) -> DataFrame:
        """Build the output rows from the request groups of closed windows."""

    def advance_clock(self, unix_time: int) -> None:
        """Mark deliveries as complete up to ``unix_time``, so an idle feed's windows can close."""
        heartbeat = self.spark.range(1, numPartitions=1).select(
            timestamp_seconds(lit(unix_time)).alias("delivered_at")
        )
        heartbeat.write.parquet(self._clock.path, mode="append")

    def end_feed(self) -> None:
        self.advance_clock(_END_OF_FEED + self._allowed_lateness)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self._clock.make_folder()
        heartbeats = self.spark.readStream.schema("delivered_at timestamp_ltz").parquet(
            self._clock.path
        )
        delivery_times = heartbeats.union(stream.select("delivered_at"))
        groups = (
            assign_windows(stream, self._offset, self._allowed_lateness, delivery_times)
            .groupBy(*DOWNLOAD_KEY, *WINDOW_COLUMNS)
            .agg(*request_group_aggregates())
        )
        return self._query("closed", stream, self.outcome(groups), self._append)

    def result(self) -> DataFrame:
        return self._closed.read()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            self._closed.write(batch_df, batch_id)


class FinalDownloadStream(ClosedWindowStream):
    """Appends each closed window's download records."""

    outcome_columns = ", ".join(f"{name} string" for name in DOWNLOAD_FIELDS)

    def outcome(self, groups: DataFrame) -> DataFrame:
        labelled = self._rules.attach(groups.filter("has_audio"), "label", "bot")
        return as_labelled_records(labelled.filter("NOT bot"))


class ClosedDayStream(ClosedWindowStream):
    """Appends each UTC day's download count as soon as delivery time passes the end of the day."""

    outcome_columns = "event_day date, downloads long"

    def __init__(self, spark: SparkSession, folder: str, rules: RuleList):
        super().__init__(spark, folder, rules, offset=0, allowed_lateness=0)

    def outcome(self, groups: DataFrame) -> DataFrame:
        # Pre-aggregate by user agent to reduce the rows matched against the rules.
        agent_counts = groups.groupBy("user_agent", *WINDOW_COLUMNS).agg(
            count_if("has_audio").alias("groups")
        )
        return (
            self._rules.attach(agent_counts, "bot")
            .groupBy(*WINDOW_COLUMNS)
            .agg(expr("sum(if(bot, 0, groups))").alias("downloads"))
            .select(utc_day("window_start").alias("event_day"), "downloads")
        )

    def result(self) -> DataFrame:
        """Return the ``downloads`` and ``late_events`` counts for each closed day."""
        late_counts = (
            self.late_events().groupBy("event_day").agg(count("*").alias("late_events"))
        )
        return super().result().join(late_counts, "event_day", "full").fillna(0)
