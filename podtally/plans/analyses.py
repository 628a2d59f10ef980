"""Queries that analyse, validate and break down download counts."""

from pyspark.sql import DataFrame, SparkSession

from podtally.operators.rolling import find_rolling_downloads
from podtally.operators.uploads import screen_uploads
from podtally.plans.inputs import EXAMPLE_SALT, Inputs
from podtally.reports import (
    addresses,
    agents,
    audience,
    episodes,
    traffic,
    verification,
    windows,
)
from podtally.sources.scratch import checkpoint_eagerly


def verify_dashboard_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile a host's reported daily downloads per show against a recount."""
    inputs = Inputs(spark, folder)
    claims = inputs.table("dashboard_claims")
    return verification.reconcile_claims(
        inputs.events, inputs.rules, inputs.catalog, claims
    )


def late_delivery_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Report how late-arriving events increased each day's download count."""
    inputs = Inputs(spark, folder)
    return verification.compute_restatements(inputs.events, inputs.rules)


def cross_source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the download overlap between pairs of hosts."""
    inputs = Inputs(spark, folder)
    with screen_uploads(
        inputs.uploads, inputs.sources, inputs.datacenters, EXAMPLE_SALT
    ) as files:
        players = inputs.rules.for_traffic(files.records)
        return checkpoint_eagerly(
            verification.compute_source_overlap(files.events(), players)
        )


def request_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each episode's funnel from raw requests to downloads, one stage per rule."""
    inputs = Inputs(spark, folder)
    return traffic.compute_request_funnel(
        inputs.requests(), inputs.datacenters, inputs.rules
    )


def downloads_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Count downloads and listeners in the access log by country and region."""
    inputs = Inputs(spark, folder)
    requests = inputs.requests("request_id", "country", "region_code")
    return traffic.count_by_location(requests, inputs.datacenters, inputs.rules)


def window_offset_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total downloads for each hourly window offset."""
    inputs = Inputs(spark, folder)
    return windows.compute_offset_sensitivity(inputs.events, inputs.rules)


def window_length_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much deduplication windows under a day would inflate each show's downloads."""
    inputs = Inputs(spark, folder)
    return windows.compare_window_lengths(inputs.events, inputs.rules, inputs.catalog)


def rolling_window_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return downloads deduplicated over 24-hour windows starting at each counted request."""
    inputs = Inputs(spark, folder)
    return find_rolling_downloads(inputs.events, inputs.rules)


def midnight_double_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's duplicate downloads caused by playback spanning midnight."""
    inputs = Inputs(spark, folder)
    return windows.count_midnight_carry_overs(inputs.events, inputs.rules)


def minimum_audio_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each episode's downloads with those requesting a minute of audio or the full file."""
    inputs = Inputs(spark, folder)
    return episodes.compute_audio_coverage(inputs.events, inputs.rules, inputs.catalog)


def download_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hourly download spikes per episode relative to the preceding week."""
    inputs = Inputs(spark, folder)
    return episodes.detect_spikes(inputs.events, inputs.rules)


def top_episodes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten episodes by downloads, with their previous-day rank."""
    inputs = Inputs(spark, folder)
    return episodes.rank_daily_episodes(inputs.events, inputs.rules)


def episode_release_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Count each episode's downloads by days since release."""
    inputs = Inputs(spark, folder)
    return episodes.compute_release_curve(inputs.events, inputs.rules, inputs.catalog)


def shared_address_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report shared IP addresses and their download counts under looser deduplication."""
    inputs = Inputs(spark, folder)
    return addresses.find_shared_addresses(inputs.events, inputs.rules)


def linked_address_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group IP addresses linked by rare user agents, e.g. when a listener switches networks."""
    inputs = Inputs(spark, folder)
    return addresses.find_linked_addresses(inputs.events, inputs.rules)


def daily_listeners_and_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily downloads, listeners, new listeners and rolling seven-day listeners."""
    inputs = Inputs(spark, folder)
    return audience.compute_daily_audience(inputs.events, inputs.rules)


def player_share_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate downloads and listeners by app, device and OS, with all subtotals."""
    inputs = Inputs(spark, folder)
    return agents.compute_player_shares(inputs.events, inputs.rules)


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each show's listener retention by weekly cohort."""
    inputs = Inputs(spark, folder)
    return audience.compute_weekly_retention(
        inputs.events, inputs.rules, inputs.catalog
    )


def show_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five shows that share the most listeners with each show."""
    inputs = Inputs(spark, folder)
    return audience.find_similar_shows(inputs.events, inputs.rules, inputs.catalog)
