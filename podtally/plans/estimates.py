"""Queries that compute estimates from sketches and from models trained on traffic data."""

from pyspark.sql import DataFrame, SparkSession

from podtally.models import agent_families, bots, forecast, fraud, generic_apps
from podtally.plans.inputs import EXAMPLE_SALT, Inputs
from podtally.reports import estimates
from podtally.sources.scratch import scratch_path
from podtally.sources.tables import write_table


def approx_daily_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily downloads from sketches stored per event day and delivery day."""
    inputs = Inputs(spark, folder)
    sketches = estimates.build_download_sketches(inputs.events, inputs.rules)
    stored_sketches = write_table(sketches, scratch_path(spark, "download-sketches"))
    return estimates.estimate_daily_downloads(stored_sketches)


def approx_show_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each show's weekly and overall listeners from stored daily sketches."""
    inputs = Inputs(spark, folder)
    sketches = estimates.build_listener_sketches(
        inputs.events, inputs.rules, inputs.catalog
    )
    stored_sketches = write_table(sketches, scratch_path(spark, "listener-sketches"))
    return estimates.estimate_show_listeners(stored_sketches)


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find IP addresses, user agents and episodes with at least 0.2% of all requests."""
    inputs = Inputs(spark, folder)
    return estimates.find_heavy_hitters(inputs.events)


def approx_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate delivery delay percentiles for each day's events."""
    inputs = Inputs(spark, folder)
    return estimates.estimate_delivery_delays(inputs.events)


def generic_player_app_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each app's share of downloads per generic user agent."""
    inputs = Inputs(spark, folder)
    return generic_apps.estimate_app_shares(inputs.events, inputs.rules)


def generic_player_app_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the app for each generic-player download from its request pattern."""
    inputs = Inputs(spark, folder)
    return generic_apps.predict_apps(inputs.events, inputs.rules)


def bot_behaviour_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each client by behavioural similarity to known bots."""
    inputs = Inputs(spark, folder)
    return bots.score_clients(inputs.events, inputs.rules)


def first_week_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each new episode's first-week downloads from its first day."""
    inputs = Inputs(spark, folder)
    return forecast.forecast_first_week(inputs.events, inputs.rules, inputs.catalog)


def unknown_agent_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster unmatched user agents by product and suggest a pattern for each cluster."""
    inputs = Inputs(spark, folder)
    return agent_families.cluster_unknown_agents(inputs.events, inputs.rules)


def download_fraud_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score downloads in the access log for signs of coordinated inflation."""
    inputs = Inputs(spark, folder)
    return fraud.score_downloads(
        inputs.requests(),
        inputs.datacenters,
        inputs.rules,
        inputs.catalog,
        EXAMPLE_SALT,
    )
