"""Queries on the reference lists: user agent rules (players and bots) and datacenter IP ranges."""

import logging

from pyspark.sql import DataFrame, SparkSession

from podtally.operators.players import with_player
from podtally.plans.inputs import Inputs
from podtally.reports import agents, traffic
from podtally.schemas import EVENT_FIELDS
from podtally.sources.scratch import scratch_path
from podtally.sources.tables import write_table

log = logging.getLogger(__name__)


def load_agent_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validated user agent rules, one row per pattern, in evaluation order."""
    return Inputs(spark, folder).rules.patterns()


def classify_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct user agent with its first matching rule, player and request count."""
    inputs = Inputs(spark, folder)
    return inputs.rules.classify_agents(inputs.events)


def human_events_with_player(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-bot events enriched with app, device and OS."""
    inputs = Inputs(spark, folder)
    events = inputs.events.select(*EVENT_FIELDS)
    return with_player(events, inputs.rules).filter("NOT bot").drop("bot")


def rule_update_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the downloads that the next rule list would drop, add or reassign to another app."""
    inputs = Inputs(spark, folder)
    return agents.compare_rule_lists(inputs.events, inputs.rules, inputs.next_rules)


def rule_usage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise traffic per rule to find rules that are unused or shadowed by earlier ones."""
    inputs = Inputs(spark, folder)
    return agents.summarise_rule_usage(inputs.events, inputs.rules)


def unknown_agent_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report traffic for user agents that the rules cannot classify."""
    inputs = Inputs(spark, folder)
    return agents.find_unknown_agents(inputs.events, inputs.rules)


def load_datacenter_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IP ranges covered by the datacenter list and quarantine its invalid rows."""
    datacenters = Inputs(spark, folder).datacenters
    quarantine_path = scratch_path(spark, "unusable-ranges")
    if invalid_count := write_table(
        datacenters.unusable_rows(), quarantine_path
    ).count():
        log.warning(
            "%d datacenter ranges list nothing; see %s.", invalid_count, quarantine_path
        )
    return datacenters.spans()


def datacenter_request_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out access log rows from datacenter IP addresses."""
    inputs = Inputs(spark, folder)
    return inputs.datacenters.drop_listed(
        inputs.table("access_log"), "ip_address"
    ).select("request_id", "ip_address", "user_agent", "started_at", "enclosure_url")


def datacenter_traffic_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Count the requests excluded by the datacenter list, grouped by datacenter owner."""
    inputs = Inputs(spark, folder)
    return traffic.count_by_datacenter_owner(
        inputs.requests(), inputs.datacenters, inputs.rules
    )


def unlisted_bot_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Find subnets with mostly bot traffic that are missing from the datacenter list."""
    inputs = Inputs(spark, folder)
    return traffic.find_bot_subnets(inputs.requests(), inputs.datacenters, inputs.rules)
