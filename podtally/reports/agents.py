"""Reports on user agent rule coverage and the impact of rule updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    when,
)

from podtally.functions.requests import is_audio_fetch
from podtally.functions.times import utc_day
from podtally.operators.downloads import filter_valid_timestamps, group_requests
from podtally.operators.players import PLAYER_NAMES, UNKNOWN, RuleList
from podtally.schemas import DOWNLOAD_KEY, LISTENER_KEY
from podtally.sources.scratch import checkpoint_eagerly


def summarise_rule_usage(events: DataFrame, rules: RuleList) -> DataFrame:
    """Count the requests each rule matches and classifies, and report shadowing by earlier rules.

    ``escaped_requests`` counts requests that match a bot rule but are classified as non-bot.
    """
    matches = rules.classify_agents(events).select(
        explode(rules.all_matches()).alias("rule_no"),
        col("rule_no").alias("decided_by"),
        col("bot").alias("decided_bot"),
        "requests",
    )
    usage = matches.groupBy("rule_no").agg(
        F.sum("requests").alias("matched"),
        expr("sum(requests) FILTER (WHERE decided_by = rule_no)").alias("decided"),
        expr("sum(requests) FILTER (WHERE NOT decided_bot)").alias("as_player"),
        expr("min(decided_by) FILTER (WHERE decided_by <> rule_no)").alias("lost_to"),
    )
    return rules.table.join(usage, "rule_no", "left").selectExpr(
        "rule_no",
        "coalesce(matched, 0) AS matched_requests",
        "coalesce(decided, 0) AS decided_requests",
        "if(bot, coalesce(as_player, 0), 0) AS escaped_requests",
        "lost_to",
        "CASE WHEN matched IS NULL THEN 'unused' WHEN decided IS NULL THEN 'shadowed'"
        " ELSE 'active' END AS status",
    )


def compare_rule_lists(
    events: DataFrame, old_rules: RuleList, new_rules: RuleList
) -> DataFrame:
    """Count downloads and user agents, including bots, by label and bot flag under both lists."""
    agent_counts = _get_downloads_including_bots(events).groupBy("user_agent").count()
    for prefix, rules in (("old", old_rules), ("new", new_rules)):
        agent_counts = rules.attach(agent_counts, "label", "bot").withColumnsRenamed(
            {"label": f"{prefix}_label", "bot": f"{prefix}_bot"}
        )
    return agent_counts.groupBy("old_label", "old_bot", "new_label", "new_bot").agg(
        F.sum("count").alias("downloads"), count("*").alias("agents")
    )


def find_unknown_agents(events: DataFrame, rules: RuleList) -> DataFrame:
    """Return non-bot user agents with no known app or OS, with their share of all requests."""
    agent_index = rules.for_traffic(events)
    is_unknown = ~col("bot") & (col("app") == UNKNOWN) & (col("os") == UNKNOWN)
    request_groups = group_requests(
        agent_index.attach(events).filter(is_unknown),
        key=[*DOWNLOAD_KEY, "rule_no"],
        requests=count("*"),
    )
    return (
        request_groups.groupBy(
            *LISTENER_KEY, col("rule_no").isNotNull().alias("has_rule")
        )
        .agg(
            F.sum("requests").alias("requests"),
            expr("count_if(has_audio AND first_ts IS NOT NULL)").alias("downloads"),
        )
        .groupBy("user_agent", "has_rule")
        .agg(
            F.sum("requests").alias("requests"),
            count("*").alias("addresses"),
            F.sum("downloads").alias("downloads"),
        )
        .select(
            "user_agent",
            "has_rule",
            "requests",
            (100.0 * col("requests") / agent_index.requests).alias("traffic_percent"),
            "addresses",
            "downloads",
        )
    )


def compute_player_shares(events: DataFrame, rules: RuleList) -> DataFrame:
    """Aggregate downloads and listeners by every combination of app, device and OS, with subtotals.

    Each listener has one user agent and therefore one player. This makes listener counts
    additive, so the cube needs no distinct count.
    """
    agent_counts = (
        _get_downloads_including_bots(events)
        .groupBy("user_agent")
        .agg(
            count("*").alias("downloads"),
            count_distinct("encoded_ip").alias("listeners"),
        )
    )
    cube = checkpoint_eagerly(
        rules.attach(agent_counts)
        .filter("NOT bot")
        .cube(*PLAYER_NAMES)
        .agg(
            F.sum("downloads").alias("downloads"), F.sum("listeners").alias("listeners")
        )
    )
    dimensions = concat_ws(
        ",", *[when(col(name).isNotNull(), name) for name in PLAYER_NAMES]
    )
    return cube.select(
        when(dimensions == "", "total").otherwise(dimensions).alias("breakdown"),
        *[coalesce(name, lit("*")).alias(name) for name in PLAYER_NAMES],
        "downloads",
        "listeners",
        (col("downloads") / cube.agg(F.max("downloads")).scalar()).alias(
            "download_share"
        ),
    )


def _get_downloads_including_bots(events: DataFrame) -> DataFrame:
    audio_fetches = filter_valid_timestamps(events.filter(is_audio_fetch()))
    return audio_fetches.select(*DOWNLOAD_KEY, utc_day("event_ts")).distinct()
