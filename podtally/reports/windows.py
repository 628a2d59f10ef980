"""Sensitivity of download counts to the offset and length of the deduplication window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    date_sub,
    expr,
    lag,
    lit,
    unix_micros,
    when,
)

from podtally.functions.times import (
    DAY,
    HOUR,
    MICROS,
    hour_of_day,
    count_distinct_windows,
)
from podtally.operators.catalog import with_catalog
from podtally.operators.downloads import daily_downloads
from podtally.operators.players import Players
from podtally.schemas import DOWNLOAD_KEY


def compute_offset_sensitivity(events: DataFrame, rules: Players) -> DataFrame:
    """Compute the download total for each of the 24 hourly window offsets.

    An offset splits a UTC day across two windows. The later window counts a download if it
    contains the day's last fetch. The earlier one counts a download if it contains the first
    fetch, unless that window was already counted for the previous day. All 24 totals can therefore
    be derived from three hour values per download.
    """
    hour_histogram = (
        _with_previous_day_fetch(events, rules)
        .groupBy(
            hour_of_day("first_fetch").alias("first_hour"),
            hour_of_day("last_fetch").alias("last_hour"),
            coalesce(hour_of_day("last_fetch_before"), lit(-1)).alias(
                "last_hour_before"
            ),
        )
        .count()
    )
    total_exprs = [
        f"coalesce(sum(count * (int(last_hour >= {hour})"
        f" + int(first_hour < {hour} AND last_hour_before < {hour}))), 0)"
        for hour in range(24)
    ]
    return (
        hour_histogram.agg(expr(f"array({', '.join(total_exprs)})").alias("totals"))
        .selectExpr(
            "posexplode(totals) AS (hour, downloads)", "totals[0] AS at_midnight"
        )
        .selectExpr(
            f"hour * {HOUR} AS offset_seconds",
            "downloads",
            "downloads - at_midnight AS difference",
        )
    )


def compare_window_lengths(
    events: DataFrame,
    rules: Players,
    catalog: DataFrame,
    lengths: Sequence[int] = (300, HOUR, 6 * HOUR, DAY),
) -> DataFrame:
    """Count each show's downloads per window length, with the ratio to the 24-hour count."""
    count_exprs = {
        str(length): count_distinct_windows("event_ts", length) for length in lengths
    }
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    episode_counts = (
        daily_downloads(events, rules, **count_exprs)
        .groupBy("episode_id")
        .agg(count("*").alias("daily"), *sum_exprs)
    )
    return (
        with_catalog(episode_counts, catalog, "show_id")
        .groupBy("show_id")
        .agg(F.sum("daily").alias("daily"), *sum_exprs)
        .unpivot(["show_id", "daily"], list(count_exprs), "length", "downloads")
        .selectExpr(
            "show_id",
            "int(length) AS window_seconds",
            "downloads",
            "downloads / daily AS inflation",
        )
    )


def count_midnight_carry_overs(
    events: DataFrame, rules: Players, max_gap: int = 300
) -> DataFrame:
    """Count each day's downloads that were also counted on the previous day.

    Downloads that resume within ``max_gap`` seconds of the previous day's last fetch are reported
    as ``carried_over``: a single playback session that spans midnight.
    """
    gap = unix_micros("first_fetch") - unix_micros("last_fetch_before")
    return (
        _with_previous_day_fetch(events, rules)
        .groupBy("download_day")
        .agg(
            count("*").alias("downloads"),
            count("last_fetch_before").alias("also_day_before"),
            count_if(gap <= max_gap * MICROS).alias("carried_over"),
        )
    )


def _with_previous_day_fetch(events: DataFrame, rules: Players) -> DataFrame:
    """Return downloads with their first and last fetch, and the key's previous-day last fetch."""
    downloads = daily_downloads(
        events, rules, first_fetch=F.min("event_ts"), last_fetch=F.max("event_ts")
    )
    by_day = Window.partitionBy(*DOWNLOAD_KEY).orderBy("download_day")
    is_consecutive_day = lag("download_day").over(by_day) == date_sub("download_day", 1)
    return downloads.withColumn(
        "last_fetch_before", when(is_consecutive_day, lag("last_fetch").over(by_day))
    )
