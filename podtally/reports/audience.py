"""Audience size, retention and overlap. A listener is a distinct (IP address, user agent) pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    date_add,
    datediff,
    expr,
    lag,
    lead,
    least,
    lit,
)

from podtally.functions.times import week_start
from podtally.operators.catalog import get_show_listeners
from podtally.operators.downloads import daily_downloads
from podtally.operators.joins import join_skewed
from podtally.operators.overlap import find_top_overlaps
from podtally.operators.players import Players
from podtally.schemas import LISTENER_KEY
from podtally.sources.scratch import stage_to_parquet


def compute_daily_audience(events: DataFrame, rules: Players) -> DataFrame:
    """Count daily downloads, listeners, new listeners and rolling seven-day listeners.

    Each listener-day is exploded over up to seven days, stopping before that listener's next
    active day, so the sliding distinct count reduces to a simple sum.
    """
    listener_window = Window.partitionBy(*LISTENER_KEY).orderBy("download_day")
    days_to_next = datediff(lead("download_day").over(listener_window), "download_day")
    return (
        daily_downloads(events, rules)
        .groupBy(*LISTENER_KEY, "download_day")
        .count()
        .select(
            "download_day",
            "count",
            lag("download_day").over(listener_window).isNull().alias("is_new"),
            least(days_to_next, lit(7)).alias("days_covered"),
        )
        .selectExpr("*", "explode(sequence(0, days_covered - 1)) AS later")
        .groupBy(date_add("download_day", "later").alias("download_day"))
        .agg(
            expr("sum(if(later = 0, count, 0))").alias("downloads"),
            expr("count_if(later = 0)").alias("listeners"),
            expr("count_if(later = 0 AND is_new)").alias("new_listeners"),
            count("*").alias("listeners_7d"),
        )
        .filter("downloads > 0")
    )


def compute_weekly_retention(
    events: DataFrame, rules: Players, catalog: DataFrame
) -> DataFrame:
    """Compute weekly listener retention per show, with cohorts defined by first download week."""
    cohort_window = Window.partitionBy("show_id", "cohort_week")
    return (
        get_show_listeners(events, rules, catalog)
        .groupBy("show_id", *LISTENER_KEY)
        .agg(collect_set(week_start("download_day")).alias("weeks"))
        .selectExpr(
            "show_id", "array_min(weeks) AS cohort_week", "explode(weeks) AS week"
        )
        .groupBy(
            "show_id",
            "cohort_week",
            expr("int(datediff(week, cohort_week) div 7)").alias("weeks_later"),
        )
        .agg(count("*").alias("listeners"))
        .withColumn("cohort_size", F.max("listeners").over(cohort_window))
    )


def find_similar_shows(
    events: DataFrame, rules: Players, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """For each show, return the ``top_n`` shows by shared listeners, with their Jaccard index."""
    listeners = get_show_listeners(events, rules, catalog).drop("download_day")
    audiences = stage_to_parquet(listeners.distinct(), "audiences")
    audience_sizes = audiences.groupBy("show_id").count()
    overlaps = find_top_overlaps(audiences, top_n)
    for show_col, size_col in (("show_id", "size"), ("other_show_id", "other_size")):
        overlaps = join_skewed(
            overlaps, audience_sizes.toDF(show_col, size_col), [show_col]
        )
    return overlaps.selectExpr(
        "show_id",
        "place",
        "other_show_id",
        "shared",
        "shared / (size + other_size - shared) AS similarity",
    )
