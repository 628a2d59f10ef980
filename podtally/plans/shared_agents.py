"""Queries on user agents that share an IP address and on app attribution for generic players."""

from pyspark.sql import DataFrame, SparkSession

from podtally.operators.agent_pairs import count_agent_pairs
from podtally.operators.lookback import with_earlier_agents
from podtally.plans.inputs import Inputs
from podtally.reports import attribution
from podtally.schemas import EVENT_FIELDS


def agent_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each event with other informative user agents at its IP in the prior five minutes."""
    return with_earlier_agents(Inputs(spark, folder).events.select(*EVENT_FIELDS))


def agent_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count event pairs that share an IP address for each pair of user agents."""
    return count_agent_pairs(Inputs(spark, folder).events)


def lookback_app_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each generic-player download to the most recent preceding app at its IP."""
    inputs = Inputs(spark, folder)
    return attribution.attribute_apps(inputs.events, inputs.rules)


def lookback_length_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Compare app attribution coverage and ambiguity across lookback lengths."""
    inputs = Inputs(spark, folder)
    return attribution.compare_lookbacks(inputs.events, inputs.rules)
