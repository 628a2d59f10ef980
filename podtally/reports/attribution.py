"""App attribution for downloads made by generic OS media players."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, get, lit, size

from podtally.functions.times import format_time
from podtally.operators.lookback import LOOKBACK_SECONDS, find_generic_downloads
from podtally.operators.players import Players
from podtally.schemas import DOWNLOAD_KEY


def attribute_apps(
    events: DataFrame, rules: Players, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Attribute each generic-player download to the most recent preceding app at its IP."""
    latest_candidate = get("candidates", 0)
    return find_generic_downloads(events, rules, lookback_seconds).select(
        *DOWNLOAD_KEY,
        format_time("first_ts").alias("event_time"),
        latest_candidate["app"].alias("attributed_app"),
        latest_candidate["gap_seconds"].alias("gap_seconds"),
        size("candidates").alias("candidate_apps"),
    )


def compare_lookbacks(
    events: DataFrame,
    rules: Players,
    lookback_lengths: Sequence[int] = (10, 30, 60, 300),
) -> DataFrame:
    """Count generic-player downloads with zero, one or multiple candidate apps per lookback."""
    players = rules.for_traffic(events)
    app_count = expr(
        "size(filter(candidates, candidate -> candidate.gap_seconds < lookback_seconds))"
    )
    return (
        players.attach(
            find_generic_downloads(events, players, max(lookback_lengths)), "label"
        )
        .withColumn("lookback_seconds", explode(lit(sorted(set(lookback_lengths)))))
        .withColumn("apps", app_count)
        .groupBy("label", "lookback_seconds")
        .agg(
            expr("count_if(apps = 0)").alias("unexplained"),
            expr("count_if(apps = 1)").alias("clear"),
            expr("count_if(apps > 1)").alias("ambiguous"),
        )
    )
