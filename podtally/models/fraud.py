"""Detect coordinated inflation among downloads that pass the user agent and datacenter filters.

Purchased downloads use ordinary user agents and unlisted IPs, so each looks legitimate on its own.
They appear as groups of downloads of one episode: from many IPs in one network within hours or
days, from one IP rotating through user agents, or from widely distributed IPs sharing a user agent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    unix_seconds,
    when,
)

from podtally.functions.addresses import hash_address, network, resolve_salt
from podtally.functions.times import DAY, HOUR, format_time
from podtally.operators.catalog import with_catalog
from podtally.operators.cleaning import get_accepted_requests
from podtally.operators.datacenters import DatacenterList
from podtally.operators.downloads import find_downloads
from podtally.operators.joins import join_skewed
from podtally.operators.players import Players
from podtally.sources.scratch import stage_to_parquet

# Grouping keys and time bucket for each group. Stats also cover the previous and next buckets.
_GROUPINGS = {
    "crowd": (["network", "episode_id"], "hour"),
    "slow": (["network", "episode_id"], "day"),
    "fleet": (["user_agent", "episode_id"], "hour"),
}

# Signals range from 0 to 1. Supporting signals measure how far a group is from organic traffic.
_SUPPORTING_SIGNALS = {
    "few_agents": "greatest(1 - least(slow_agents / slow_addresses, 1), fleet_share * fleet_size)",
    "narrow_interest": "slow_downloads / network_downloads",
    "dominates_episode": "greatest(slow_downloads, fleet_downloads) / episode_id_downloads",
    "old_episode": f"coalesce(least(greatest(age_seconds / {7 * DAY}, 0), 1), 0)",
}
_COORDINATION_SIGNALS = {
    "address_crowd": "1 - exp(-(crowd_addresses - 1) / 8)",
    "slow_crowd": "(1 - exp(-(slow_addresses - 1) / 16)) * narrow_interest",
    "agent_rotation": (
        "(1 - exp(-greatest(crowd_agents / crowd_addresses - 3, 0) / 8)) * narrow_interest"
    ),
    # Down-weight new releases, where one app's automatic downloads also resemble a bot fleet.
    "agent_fleet": f"fleet_share * fleet_size * if(age_seconds < {2 * DAY}, 0.25, 1)",
}

# Expected odds of this user agent versus all others for an episode, based on the remaining traffic.
_BASELINE_ODDS = (
    "(user_agent_downloads - fleet_downloads)"
    " / (all_downloads - user_agent_downloads - (audience_downloads - fleet_downloads) + 1)"
)
_FLEET_FEATURES = {
    "fleet_share": "fleet_downloads / audience_downloads",
    "fleet_size": f"""1 - exp(-greatest(
        fleet_addresses - 1 - (audience_downloads - fleet_downloads) * {_BASELINE_ODDS}, 0) / 150)""",
}


def score_downloads(
    requests: DataFrame,
    datacenters: DatacenterList,
    rules: Players,
    catalog: DataFrame,
    salt: str | None = None,
) -> DataFrame:
    """Return each download in a raw log with a ``fraud_score`` from 0 to 1 and its ``signs``.

    A nonzero score requires a coordination signal, which the supporting signals then amplify.
    Gateways and offices also generate many downloads, but from one IP and across many episodes.
    Releases also cause spikes, but across many networks and user agents. IP addresses and networks
    are only output in hashed form.
    """
    resolved_salt = resolve_salt(requests.sparkSession, salt)
    downloads = stage_to_parquet(
        find_downloads(
            get_accepted_requests(requests, datacenters),
            rules.for_traffic(requests),
            key=["ip", "user_agent", "episode_id"],
        ).select(
            hash_address(col("ip"), resolved_salt).alias("encoded_ip"),
            "user_agent",
            "episode_id",
            "first_ts",
            hash_address(network(col("ip")), resolved_salt).alias("network"),
            floor(unix_seconds("first_ts") / HOUR).alias("hour"),
            floor(unix_seconds("first_ts") / DAY).alias("day"),
        ),
        "downloads",
    )
    features = downloads.withColumn("all_downloads", lit(downloads.count()))
    for name, (key, period) in _GROUPINGS.items():
        features = join_skewed(
            features, _compute_group_stats(downloads, name, key, period), [*key, period]
        )
    audience_counts = _around(downloads, "hour").groupBy("episode_id", "hour").count()
    audience_counts = audience_counts.withColumnRenamed("count", "audience_downloads")
    features = join_skewed(features, audience_counts, ["episode_id", "hour"])
    for key in ("network", "episode_id", "user_agent"):
        totals = downloads.groupBy(key).agg(count("*").alias(f"{key}_downloads"))
        features = join_skewed(features, totals, [key])
    features = with_catalog(
        features, catalog, "show_id", "published_at", how="left"
    ).withColumn("age_seconds", unix_seconds("first_ts") - unix_seconds("published_at"))
    for signals in (_FLEET_FEATURES, _SUPPORTING_SIGNALS, _COORDINATION_SIGNALS):
        features = features.withColumns(
            {name: expr(signal) for name, signal in signals.items()}
        )
    coordination, signals = greatest(*_COORDINATION_SIGNALS), [
        *_COORDINATION_SIGNALS,
        *_SUPPORTING_SIGNALS,
    ]
    support = expr(f"({' + '.join(_SUPPORTING_SIGNALS)}) / {len(_SUPPORTING_SIGNALS)}")
    triggered_signals = [
        when((coordination >= 0.5) & (col(name) >= 0.5), name) for name in signals
    ]
    return features.select(
        "encoded_ip",
        "user_agent",
        "episode_id",
        format_time("first_ts").alias("event_time"),
        "show_id",
        "network",
        "crowd_downloads",
        "crowd_addresses",
        (coordination * (0.4 + 0.6 * support)).alias("fraud_score"),
        concat_ws(",", *triggered_signals).alias("signs"),
    )


def _around(downloads: DataFrame, period: str) -> DataFrame:
    """Explode each download into its own time bucket and the two adjacent buckets."""
    return downloads.withColumn(
        period, explode(sequence(col(period) - 1, col(period) + 1))
    )


def _compute_group_stats(
    downloads: DataFrame, prefix: str, group_key: Sequence[str], period: str
) -> DataFrame:
    return (
        _around(downloads, period)
        .groupBy(*group_key, period)
        .agg(
            count("*").alias(f"{prefix}_downloads"),
            count_distinct("encoded_ip").alias(f"{prefix}_addresses"),
            count_distinct("user_agent").alias(f"{prefix}_agents"),
        )
    )
