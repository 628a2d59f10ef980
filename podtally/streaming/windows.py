"""Streaming 24-hour event-time windows with a watermark on delivery time.

An event-time watermark would let one host with a fast clock close windows for all hosts, and
would make lateness depend on micro-batch boundaries. Instead, each event's ``delivered_at``
determines whether it is late. The stream arrives in that order, and the watermark tracks it.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    struct,
    unix_millis,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from podtally.functions.times import DAY, utc_day, window_start
from podtally.operators.downloads import filter_valid_timestamps
from podtally.operators.players import RuleList
from podtally.schemas import EVENT_FIELDS
from podtally.sources.batch_log import BatchLog
from podtally.sources.scratch import cached
from podtally.sources.tables import TABLE_SCHEMAS
from podtally.streaming.job import StreamJob

# Group by both: ``window`` enables state eviction, and ``window_start`` identifies the window.
WINDOW_COLUMNS = ("window", "window_start")

# Spark's watermark starts at the Unix epoch, so clamp earlier times to keep their windows open.
_WATERMARK_TIME = "greatest(event_ts, timestamp_seconds(0))"


class WindowedJob(StreamJob):
    """A job that aggregates over windows starting ``offset`` seconds after UTC midnight.

    A window closes once delivery time is ``allowed_lateness`` seconds past its end, or never if
    that is ``None``. Every event with a valid timestamp is either counted or written to
    ``<folder>/late``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleList,
        offset: int | None = 0,
        allowed_lateness: int | None = None,
    ):
        super().__init__(spark, folder)
        self._rules = rules
        self._offset = offset
        self._allowed_lateness = allowed_lateness
        self._late = BatchLog(spark, f"{folder}/late", TABLE_SCHEMAS["request_events"])

    def late_events(self) -> DataFrame:
        """Return events that arrived after their window closed, with their UTC ``event_day``."""
        valid_events = filter_valid_timestamps(self._late.read())
        return valid_events.withColumn("event_day", utc_day("event_ts")).drop(
            "event_ts"
        )

    def _query(
        self,
        query_name: str,
        events: DataFrame,
        results: DataFrame,
        publish: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> dict[str, DataStreamWriter]:
        """Build one query that publishes each micro-batch's results and records its late events.

        Spark silently drops rows for closed windows, even rows delivered on time but read out of
        order. Input events are therefore also sent to the sink, which checks them against the
        watermark.
        """
        if self._allowed_lateness is None:
            return {
                query_name: results.writeStream.outputMode(output_mode).foreachBatch(
                    publish
                )
            }

        def route_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_ts = window_start(expr(_WATERMARK_TIME), offset=self._offset)
            was_closed = unix_millis(start_ts) + 1_000 * DAY <= self._watermark(
                query_name, batch_id - 1
            )
            late_filter = was_closed | is_late(self._offset, self._allowed_lateness)
            with cached(
                batch_df.filter(isnotnull("result") | late_filter)
            ) as output_df:
                if output_df.filter("result IS NULL").count():
                    self._late.write(output_df.filter("result IS NULL"), batch_id)
                publish(
                    output_df.filter("result IS NOT NULL").select("result.*"), batch_id
                )

        combined_df = results.select(struct("*").alias("result")).unionByName(
            filter_valid_timestamps(events).select(
                *EVENT_FIELDS, "delivered_at", "event_ts"
            ),
            allowMissingColumns=True,
        )
        return {
            query_name: combined_df.writeStream.outputMode(output_mode).foreachBatch(
                route_batch
            )
        }

    def _watermark(self, query_name: str, batch_id: int) -> int:
        """Read a micro-batch's watermark, in Unix milliseconds, from the checkpoint offset log."""
        if batch_id < 0:
            return 0
        entry = (self.checkpoint(query_name) / f"offsets/{batch_id}").read_text()
        return json.loads(entry.splitlines()[1])["batchWatermarkMs"]


def is_late(offset: int | None = 0, allowed_lateness: int = 0) -> Column:
    """Flag events delivered at least ``allowed_lateness`` seconds after their window ended."""
    closes_at = unix_seconds(window_start("event_ts", offset=offset)) + (
        DAY + allowed_lateness
    )
    return unix_seconds("delivered_at") >= closes_at


def assign_windows(
    events: DataFrame,
    offset: int | None = 0,
    allowed_lateness: int | None = None,
    clock: DataFrame | None = None,
) -> DataFrame:
    """Return events with valid timestamps, adding the ``WINDOW_COLUMNS`` grouping keys.

    If ``allowed_lateness`` (in seconds) is set, late events are filtered out and Spark evicts the
    state of closed windows. If it is ``None``, all windows stay open and no event is dropped as
    late. ``clock`` is the stream whose ``delivered_at`` advances the watermark, and defaults to
    ``events``.
    """
    valid_events = filter_valid_timestamps(events).withColumns(
        {
            "window_start": window_start("event_ts", offset=offset),
            "_time": expr(_WATERMARK_TIME),
        }
    )
    if allowed_lateness is not None:
        # These rows only advance the watermark. A filter on its column is not pushed below it.
        watermark_df = (
            (events if clock is None else clock)
            .select(col("delivered_at").alias("_time"))
            .withWatermark("_time", f"{allowed_lateness} seconds")
            .filter("_time IS NULL")
        )
        on_time_events = valid_events.filter(~is_late(offset, allowed_lateness))
        valid_events = watermark_df.unionByName(
            on_time_events, allowMissingColumns=True
        )
    start = f"{(offset or 0) % DAY} seconds"
    return valid_events.select(
        "*", window("_time", f"{DAY} seconds", startTime=start)
    ).drop("_time")
