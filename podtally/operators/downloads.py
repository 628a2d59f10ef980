"""Download counting logic.

A download is a unique combination of IP address, non-bot agent, episode and 24-hour window with
at least one audio fetch. Every step supports partial aggregation, so a hot key is reduced to
one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from podtally.functions.requests import download_id, is_audio_fetch, is_get, is_probe
from podtally.functions.times import format_time, parse_time, utc_day, window_start
from podtally.operators.columns import with_columns_no_pushdown
from podtally.operators.players import Players, without_bots
from podtally.schemas import DOWNLOAD_FIELDS, DOWNLOAD_KEY


def with_event_ts(events: DataFrame) -> DataFrame:
    """Add ``event_ts`` if missing by parsing ``event_time``. Unparseable values become null."""
    if "event_ts" in events.columns:
        return events
    return with_columns_no_pushdown(events, event_ts=parse_time(col("event_time")))


def filter_valid_timestamps(events: DataFrame) -> DataFrame:
    """Return events with a valid timestamp, parsed as ``event_ts``."""
    return with_event_ts(events).filter("event_ts IS NOT NULL")


def request_group_aggregates() -> list[Column]:
    """Return the ``first_ts`` (earliest request) and ``has_audio`` (any audio fetch) aggregates."""
    return [
        F.min("event_ts").alias("first_ts"),
        bool_or(is_audio_fetch()).alias("has_audio"),
    ]


def group_requests(
    events: DataFrame,
    offset: int | Column | None = 0,
    *,
    key: Sequence[str] = DOWNLOAD_KEY,
    **aggregates: Column,
) -> DataFrame:
    """Group events by key and 24-hour window, whether or not they qualify as a download.

    Each group has its ``window_start``, the :func:`request_group_aggregates` and the named
    ``aggregates``. Events with invalid timestamps are grouped under a null window.
    """
    return (
        with_event_ts(events)
        .groupBy(*key, window_start("event_ts", offset=offset).alias("window_start"))
        .agg(
            *request_group_aggregates(),
            *[value.alias(name) for name, value in aggregates.items()],
        )
    )


def find_downloads(
    events: DataFrame,
    rules: Players,
    offset: int | Column | None = 0,
    *,
    key: Sequence[str] = DOWNLOAD_KEY,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per download, with ``first_ts`` from its earliest request of any method.

    Windows start ``offset`` seconds after UTC midnight.
    """
    non_bot_events = filter_valid_timestamps(without_bots(events, rules))
    groups = group_requests(non_bot_events, offset, key=key, **aggregates)
    return groups.filter("has_audio").drop("has_audio")


def as_download_records(
    downloads: DataFrame, players: Players, *keep: str
) -> DataFrame:
    """Label downloads and select the six download record fields, then the ``keep`` columns."""
    return as_labelled_records(players.attach(downloads, "label"), *keep)


def as_labelled_records(downloads: DataFrame, *keep: str | Column) -> DataFrame:
    """Like :func:`as_download_records`, for downloads that already have their agent's ``label``."""
    fields = {
        "id": download_id(),
        "event_time": format_time("first_ts"),
        "app": col("label"),
    }
    return downloads.withColumns(fields).select(*DOWNLOAD_FIELDS, *keep)


def to_downloads(
    events: DataFrame, rules: Players, offset: int | None = 0
) -> DataFrame:
    """Apply the full counting logic to convert events into download records."""
    players = rules.for_traffic(events)
    return as_download_records(find_downloads(events, players, offset), players)


def audio_fetches(events: DataFrame, rules: Players) -> DataFrame:
    """Return non-bot audio fetches with a valid ``event_ts``, adding ``download_day``."""
    fetches = rules.for_traffic(events).drop_bots(events.filter(is_audio_fetch()))
    return filter_valid_timestamps(fetches).withColumn(
        "download_day", utc_day("event_ts")
    )


def daily_downloads(
    events: DataFrame, rules: Players, **aggregates: Column
) -> DataFrame:
    """Return one row per download by UTC day, with the named aggregates of its audio fetches.

    This is cheaper than :func:`find_downloads` when the download timestamp is not needed, as
    all other requests are filtered out at the scan.
    """
    fetches = audio_fetches(events, rules)
    key = [*DOWNLOAD_KEY, "download_day"]
    if not aggregates:
        return fetches.select(key).distinct()
    return fetches.groupBy(key).agg(
        *[value.alias(name) for name, value in aggregates.items()]
    )


def get_untimed_downloads(events: DataFrame, rules: Players) -> DataFrame:
    """Return download records by UTC day without timestamps, which all-time counts do not need."""
    players = rules.for_traffic(events)
    labelled = players.attach(daily_downloads(events, players), "label")
    return labelled.select(
        download_id().alias("id"), *DOWNLOAD_KEY, col("label").alias("app")
    )


def get_rejected_groups(
    events: DataFrame, rules: Players, offset: int | None = 0
) -> DataFrame:
    """Return non-bot request groups that do not qualify as downloads, with the ``reason``."""
    groups = group_requests(
        filter_valid_timestamps(without_bots(events, rules)),
        offset,
        requests=count("*"),
        gets=count_if(is_get()),
        probes=count_if(is_get() & is_probe()),
    )
    reason = (
        when(col("gets") == 0, "no_get")
        .when(col("gets") == col("probes"), "probe_only")
        .otherwise("no_bytes")
    )
    return groups.filter("NOT has_audio").select(
        *DOWNLOAD_KEY,
        utc_day("window_start").alias("request_day"),
        reason.alias("reason"),
        "requests",
        "gets",
        format_time("first_ts").alias("first_time"),
    )
