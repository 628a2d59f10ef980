"""Streaming jobs that incrementally update download count reports.

A stateful aggregation determines how each micro-batch changes the downloads. Only those changes
are applied to the stored counts, so earlier events are never reprocessed.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, current_timestamp, expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from podtally.functions.requests import is_audio_fetch
from podtally.functions.times import HOUR, format_time, utc_day, window_start
from podtally.operators.players import Players, RuleList
from podtally.schemas import DOWNLOAD_KEY
from podtally.sources.merged_table import MergedTable
from podtally.sources.scratch import cached
from podtally.streaming.windows import WINDOW_COLUMNS, WindowedJob, assign_windows


class CountStream(WindowedJob):
    """Base class for jobs that maintain ``downloads`` counts by key, deduplicated per UTC day.

    ``allowed_lateness`` is in seconds; ``None`` accepts late events indefinitely.
    """

    key_columns: str
    day_column: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleList,
        allowed_lateness: int | None = None,
    ):
        super().__init__(spark, folder, rules, 0, allowed_lateness)
        self._counts = MergedTable(
            spark,
            f"{folder}/counts",
            f"{self.key_columns}, downloads long",
            {"downloads": F.sum},
            self.day_column,
        )

    def changes(self, events: DataFrame) -> DataFrame:
        """Return the change stream. By default, emit each download once, on its first audio fetch.

        A group is new if all its fetches share one micro-batch timestamp. Unlike
        ``dropDuplicates``, an aggregation combines a hot key's rows map-side, before the shuffle.
        """
        return (
            assign_windows(
                events.filter(is_audio_fetch()), 0, self._allowed_lateness, clock=events
            )
            .withColumn("batch", current_timestamp())
            .groupBy(*DOWNLOAD_KEY, *WINDOW_COLUMNS)
            .agg(expr("min(batch) = max(batch)").alias("is_new"))
            .filter("is_new")
            .select("user_agent", "episode_id", "window_start")
        )

    @abstractmethod
    def increments(self, changes: DataFrame, players: Players) -> DataFrame:
        """Convert a micro-batch of changes to the table's key columns and ``downloads`` deltas."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return self._query(
            "counts", stream, self.changes(stream), self._publish, "update"
        )

    def result(self) -> DataFrame:
        return self._counts.read().filter("downloads > 0")

    def _publish(self, changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            players = self._rules.for_traffic(changes)
            self._counts.upsert(self.increments(changes, players), batch_id)


class RunningTotalsStream(CountStream):
    """Maintains all-time download totals: overall, by episode and by app."""

    key_columns = "report string, label string"

    def increments(self, changes: DataFrame, players: Players) -> DataFrame:
        downloads = players.attach(changes, "label", "bot").filter("NOT bot")
        return downloads.selectExpr(
            "stack(3, 'count', '', 'episodes', episode_id, 'apps', label) AS (report, label)",
            "1L AS downloads",
        )


class EpisodeDayStream(CountStream):
    """Counts downloads per episode and day."""

    key_columns = "episode_id string, download_day date"
    day_column = "download_day"

    def increments(self, changes: DataFrame, players: Players) -> DataFrame:
        return players.drop_bots(changes).withColumns(
            {"download_day": utc_day("window_start"), "downloads": lit(1)}
        )


class HourlyStream(CountStream):
    """Counts downloads per UTC hour. A late request can move its download to an earlier hour."""

    key_columns = "hour_start timestamp_ltz"

    def changes(self, events: DataFrame) -> DataFrame:
        """Return downloads whose hour changed, with the old (``before``) and new (``now``) hour.

        A streaming aggregation emits only its updated value. To recover the previous one, each
        hour is tagged with its micro-batch timestamp, which is stable across replays.
        """
        batch_entry = struct(
            current_timestamp().alias("batch"),
            window_start("event_ts", HOUR).alias("hour"),
            is_audio_fetch().alias("audio"),
        )
        return (
            assign_windows(events, 0, self._allowed_lateness)
            .withColumn("note", batch_entry)
            .groupBy(*DOWNLOAD_KEY, *WINDOW_COLUMNS)
            .agg(collect_set("note").alias("notes"))
            .withColumn(
                "old", expr("filter(notes, note -> note.batch <> current_timestamp())")
            )
            .selectExpr(
                "user_agent",
                "if(array_contains(old.audio, true), array_min(old.hour), NULL) AS before",
                "if(array_contains(notes.audio, true), array_min(notes.hour), NULL) AS now",
            )
            .filter("before IS DISTINCT FROM now")
        )

    def increments(self, changes: DataFrame, players: Players) -> DataFrame:
        return (
            players.drop_bots(changes)
            .selectExpr("stack(2, before, -1L, now, 1L) AS (hour_start, downloads)")
            .filter("hour_start IS NOT NULL")
        )

    def result(self) -> DataFrame:
        return super().result().withColumn("hour_start", format_time("hour_start"))
