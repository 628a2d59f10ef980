"""A download table maintained incrementally by upserting each batch of events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from podtally.functions.requests import is_audio_fetch
from podtally.functions.times import format_time, utc_day
from podtally.operators.downloads import (
    as_labelled_records,
    filter_valid_timestamps,
    group_requests,
)
from podtally.operators.players import RuleList
from podtally.sources.merged_table import MergedTable

_GROUP_SCHEMA = (
    "encoded_ip string, user_agent string, episode_id string, window_start timestamp_ltz,"
    " label string, first_ts timestamp_ltz, counted_at timestamp_ltz, window_day date"
)


class DownloadTable:
    """Request groups partitioned by day. Groups with an audio fetch count as downloads.

    Groups without one are also stored, because their earliest request sets the download's
    timestamp if the fetch arrives later. Both timestamps are merged with ``min``, so late and
    duplicate events produce the same table as a full recompute.
    """

    def __init__(self, spark: SparkSession, path: str):
        aggregations = {"label": F.min, "first_ts": F.min, "counted_at": F.min}
        self._groups = MergedTable(
            spark, path, _GROUP_SCHEMA, aggregations, day="window_day"
        )

    def merge_events(
        self, events: DataFrame, batch_id: int, rules: RuleList, offset: int | None = 0
    ) -> None:
        """Upsert a batch of events. An already committed batch is skipped without being read."""
        if self._groups.has_batch(batch_id):
            return
        player_index = rules.for_traffic(events)
        groups = group_requests(
            filter_valid_timestamps(player_index.drop_bots(events)),
            offset,
            counted_at=F.min(when(is_audio_fetch(), col("delivered_at"))),
        )
        updates = player_index.attach(groups, "label").withColumn(
            "window_day", utc_day("window_start")
        )
        self._groups.upsert(updates, batch_id)

    def downloads(self) -> DataFrame:
        """Return download records with ``window_start`` and the delivery time ``counted_at``."""
        time_cols = [
            format_time(name).alias(name) for name in ("window_start", "counted_at")
        ]
        return as_labelled_records(
            self._groups.read().filter("counted_at IS NOT NULL"), *time_cols
        )
