"""Verification of published counts: reconciliation, late-event restatements and source overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    sort_array,
    struct,
    unix_seconds,
)

from podtally.functions.times import DAY, HOUR, day_start, format_time
from podtally.operators.catalog import with_catalog
from podtally.operators.downloads import audio_fetches, daily_downloads
from podtally.operators.players import Players
from podtally.reports.episodes import count_daily_episode_downloads
from podtally.schemas import DOWNLOAD_KEY
from podtally.sources.scratch import checkpoint_eagerly


def reconcile_claims(
    events: DataFrame, rules: Players, catalog: DataFrame, claims: DataFrame
) -> DataFrame:
    """Compare the latest claim per show and day with the recomputed count, and add a verdict."""
    actual_counts = (
        with_catalog(count_daily_episode_downloads(events, rules), catalog, "show_id")
        .groupBy("show_id", "download_day")
        .agg(F.sum("downloads").alias("counted"))
    )
    latest_claim = F.max(struct("reported_at", "claim_id", "claimed_downloads"))
    claimed_counts = claims.groupBy(
        "show_id", col("claim_day").alias("download_day")
    ).agg(latest_claim["claimed_downloads"].alias("claimed"))
    verdict = expr(
        "CASE WHEN difference > 0 THEN 'over' WHEN difference < 0 THEN 'under'"
        " WHEN difference = 0 THEN 'match' ELSE 'unclaimed' END"
    )
    return (
        actual_counts.join(claimed_counts, ["show_id", "download_day"], "full")
        .fillna({"counted": 0})
        .withColumn("difference", col("claimed") - col("counted"))
        .withColumn("verdict", verdict)
    )


def compute_restatements(events: DataFrame, rules: Players) -> DataFrame:
    """Count daily downloads as of end of day, an hour later and a day later, and in total."""
    lateness = unix_seconds("known_at") - unix_seconds(day_start("download_day")) - DAY
    return (
        daily_downloads(events, rules, known_at=F.min("delivered_at"))
        .groupBy("download_day")
        .agg(
            count_if(lateness < 0).alias("at_close"),
            count_if(lateness < HOUR).alias("after_hour"),
            count_if(lateness < DAY).alias("after_day"),
            count("*").alias("downloads"),
            format_time(F.max("known_at")).alias("settled_at"),
        )
    )


def compute_source_overlap(events: DataFrame, rules: Players) -> DataFrame:
    """Count the downloads shared by each pair of sources. ``events`` must include ``source_id``.

    Downloads are pre-aggregated by their set of sources, so pairs are generated once per set.
    """
    source_sets = checkpoint_eagerly(
        audio_fetches(events, rules)
        .groupBy(*DOWNLOAD_KEY, "download_day")
        .agg(sort_array(collect_set("source_id")).alias("sources"))
        .groupBy("sources")
        .count()
    )
    exploded_sources = source_sets.withColumn("source_a", explode("sources"))
    totals = exploded_sources.groupBy("source_a").agg(F.sum("count"))
    return (
        exploded_sources.withColumn("source_b", explode("sources"))
        .filter("source_a < source_b")
        .groupBy("source_a", "source_b")
        .agg(F.sum("count").alias("shared"))
        .join(totals.toDF("source_a", "downloads_a"), "source_a")
        .join(totals.toDF("source_b", "downloads_b"), "source_b")
        .select("source_a", "source_b", "shared", "downloads_a", "downloads_b")
    )
