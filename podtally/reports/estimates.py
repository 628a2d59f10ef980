"""Approximate metrics from bounded-size sketches, for reports that do not need exact counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_seconds,
    xxhash64,
)

from podtally.functions.times import week_start, utc_day
from podtally.operators.catalog import get_show_listeners
from podtally.operators.downloads import audio_fetches, filter_valid_timestamps
from podtally.operators.players import Players
from podtally.schemas import DOWNLOAD_KEY, LISTENER_KEY

# Sizes of the HyperLogLog sketches as powers of two, for standard errors of 0.4% and 0.8%.
DOWNLOAD_SKETCH_BITS = 16
LISTENER_SKETCH_BITS = 14


def build_download_sketches(events: DataFrame, rules: Players) -> DataFrame:
    """Build one HyperLogLog sketch of downloads per event day and delivery day."""
    sketch = hll_sketch_agg(xxhash64(*DOWNLOAD_KEY), DOWNLOAD_SKETCH_BITS)
    return (
        audio_fetches(events, rules)
        .groupBy("download_day", utc_day("delivered_at").alias("delivery_day"))
        .agg(sketch.alias("sketch"))
    )


def estimate_daily_downloads(sketches: DataFrame) -> DataFrame:
    """Estimate downloads per day, deduplicated across sketches."""
    return sketches.groupBy("download_day").agg(
        _hll_union_estimate().alias("downloads_estimate")
    )


def build_listener_sketches(
    events: DataFrame, rules: Players, catalog: DataFrame
) -> DataFrame:
    """Build one HyperLogLog sketch of listeners per show and day."""
    sketch = hll_sketch_agg(xxhash64(*LISTENER_KEY), LISTENER_SKETCH_BITS)
    return (
        get_show_listeners(events, rules, catalog)
        .groupBy("show_id", "download_day")
        .agg(sketch.alias("sketch"))
    )


def estimate_show_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per show and ``span``: a week (its Monday's date) or ``all``."""
    spans = array(week_start("download_day").cast("string"), lit("all"))
    return (
        sketches.withColumn("span", explode(spans))
        .groupBy("show_id", "span")
        .agg(_hll_union_estimate().alias("listeners_estimate"))
    )


def find_heavy_hitters(
    events: DataFrame,
    attributes: Sequence[str] = DOWNLOAD_KEY,
    min_share: float = 0.002,
) -> DataFrame:
    """Find the values of each attribute that account for at least ``min_share`` of all requests.

    A Misra-Gries summary yields at most ``2 / min_share`` candidates per attribute, with no false
    negatives. A second scan counts only those candidates, so rare values are never shuffled.
    """
    hashes = events.select(*[xxhash64(name).alias(name) for name in attributes])
    frequent_items = hashes.stat.freqItems(list(attributes), min_share / 2).first()
    candidates = [
        expr(
            f"if(xxhash64({name}) IN ({', '.join(map(str, items or [0]))}), {name}, NULL)"
        )
        .cast("string")
        .alias(name)
        for name, items in zip(attributes, frequent_items)
    ]
    # Non-candidate values are grouped under null, so they still contribute to the total.
    total = F.sum("requests_estimate").over(Window.partitionBy("attribute"))
    return (
        events.select(candidates)
        .unpivot([], list(attributes), "attribute", "attribute_value")
        .groupBy("attribute", "attribute_value")
        .agg(count("*").alias("requests_estimate"))
        .withColumn("share", col("requests_estimate") / total)
        .filter(col("attribute_value").isNotNull() & (col("share") >= min_share))
        .drop("share")
    )


def estimate_delivery_delays(events: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 delivery delay in seconds for each event day."""
    delay = unix_seconds("delivered_at") - unix_seconds("event_ts")
    return (
        filter_valid_timestamps(events)
        .groupBy(utc_day("event_ts").alias("event_day"))
        .agg(
            count("*").alias("requests"),
            percentile_approx(delay, [0.5, 0.95, 0.99], accuracy=2_000).alias("delays"),
        )
        .selectExpr(
            "event_day",
            "requests",
            "delays[0] AS p50",
            "delays[1] AS p95",
            "delays[2] AS p99",
        )
    )


def _hll_union_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))
