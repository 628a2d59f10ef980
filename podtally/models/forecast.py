"""Forecast an episode's first-week downloads from its first day."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    lit,
    md5,
    unix_micros,
    when,
)

from podtally.functions.times import DAY, MICROS
from podtally.models.training import is_held_out, linear_score
from podtally.operators.catalog import with_catalog
from podtally.operators.downloads import find_downloads
from podtally.operators.players import Players
from podtally.sources.scratch import checkpoint_eagerly

_DAY_MICROS = DAY * MICROS
_WEEK_MICROS = 7 * _DAY_MICROS


def count_first_week_downloads(
    events: DataFrame, rules: Players, catalog: DataFrame
) -> DataFrame:
    """Count early downloads for each episode whose first day falls within the observed period.

    ``late_first_day`` covers hours 12 to 24. ``first_week`` is null until the week is complete.
    """
    download_time = unix_micros("first_ts")
    release_time = unix_micros("published_at")
    intervals = {
        "first_day": (0, _DAY_MICROS),
        "late_first_day": (_DAY_MICROS // 2, _DAY_MICROS),
        "first_week": (0, _WEEK_MICROS),
    }
    counts = checkpoint_eagerly(
        with_catalog(find_downloads(events, rules), catalog, "published_at", how="left")
        .groupBy("episode_id")
        .agg(
            F.min(download_time).alias("earliest"),
            F.max(download_time).alias("latest"),
            *[
                count_if((download_time - release_time).between(start, end - 1)).alias(
                    name
                )
                for name, (start, end) in intervals.items()
            ],
        )
    )
    earliest, latest = counts.agg(F.min("earliest"), F.max("latest")).first()
    return (
        catalog.filter(
            (release_time >= lit(earliest))
            & (release_time + _DAY_MICROS <= lit(latest))
        )
        .join(counts, "episode_id", "left")
        .fillna(0, list(intervals))
        .select(
            "episode_id",
            "first_day",
            "late_first_day",
            when(release_time + _WEEK_MICROS <= lit(latest), col("first_week")).alias(
                "first_week"
            ),
        )
    )


def forecast_first_week(
    events: DataFrame, rules: Players, catalog: DataFrame
) -> DataFrame:
    """Forecast each episode's first week as its first-day count plus a prediction for days 2 to 7.

    A linear regression is trained on complete weeks that are not ``held_out``. Variance grows with
    the count, so episodes are weighted inversely to their first-day count to stop popular ones from
    dominating the fit. With no training data, the forecast falls back to the first-day count.
    """
    episodes = checkpoint_eagerly(
        count_first_week_downloads(events, rules, catalog).withColumn(
            "held_out", is_held_out(md5("episode_id"))
        )
    )
    features = array("first_day", "late_first_day")
    training = episodes.filter("first_week IS NOT NULL AND NOT held_out").select(
        array_to_vector(features).alias("features"),
        expr("double(first_week - first_day)").alias("label"),
        expr("1 / (first_day + 1)").alias("weight"),
    )
    rest_of_week = lit(0.0)
    if not training.isEmpty():
        model = LinearRegression(
            weightCol="weight", solver="normal", regParam=1e-3
        ).fit(training)
        rest_of_week = greatest(linear_score(model, features), rest_of_week)
    forecast = (col("first_day") + rest_of_week).alias("forecast")
    return episodes.select(
        "episode_id", "first_day", "first_week", "held_out", forecast
    )
