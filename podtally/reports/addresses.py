"""Reports on IP addresses shared by many listeners and listeners who use multiple addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from podtally.functions.times import HOUR, count_distinct_windows
from podtally.operators.components import connected_components
from podtally.operators.downloads import daily_downloads
from podtally.operators.joins import Lookup, join_lookup, join_skewed
from podtally.operators.players import Players
from podtally.schemas import LISTENER_KEY
from podtally.sources.scratch import checkpoint_eagerly, stage_to_parquet


def find_shared_addresses(
    events: DataFrame, rules: Players, min_agents: int = 5
) -> DataFrame:
    """Find IPs with many user agents and count downloads under daily and hourly deduplication."""
    by_agent = ["encoded_ip", "user_agent"]
    by_day = ["encoded_ip", "download_day"]
    ip_stats = checkpoint_eagerly(
        daily_downloads(events, rules, hours=count_distinct_windows("event_ts", HOUR))
        .groupingSets([by_agent, by_day], "encoded_ip", "user_agent", "download_day")
        .agg(count("*").alias("downloads"), F.sum("hours").alias("hours"))
        .groupBy("encoded_ip")
        .agg(
            count("user_agent").alias("agents"),
            *[
                expr(f"{agg_expr} FILTER (WHERE download_day IS NOT NULL)").alias(name)
                for name, agg_expr in (
                    ("downloads", "sum(downloads)"),
                    ("peak_day_downloads", "max(downloads)"),
                    ("hourly_rule_downloads", "sum(hours)"),
                )
            ],
        )
    )
    share = col("downloads") / ip_stats.agg(F.sum("downloads")).scalar()
    return ip_stats.filter(col("agents") >= min_agents).withColumn(
        "download_share", share
    )


def find_linked_addresses(
    events: DataFrame, rules: Players, max_addresses: int = 3
) -> DataFrame:
    """Group IPs linked by rare user agents and recount downloads as if each group were one IP.

    A user agent is rare if it downloads from at least two and at most ``max_addresses`` IPs.
    """
    downloads = stage_to_parquet(daily_downloads(events, rules), "downloads")
    listeners = downloads.select(*LISTENER_KEY).distinct()
    rare_agents = (
        listeners.groupBy("user_agent")
        .agg(count("*").alias("addresses"), F.min("encoded_ip").alias("a"))
        .filter(col("addresses").between(2, max_addresses))
    )
    edges = join_skewed(listeners.toDF("b", "user_agent"), rare_agents, ["user_agent"])
    components = Lookup.of_table(
        connected_components(edges.filter("a <> b")).withColumnRenamed(
            "node", "encoded_ip"
        )
    )
    component_sizes = components.rows.groupBy("component").agg(
        F.min("encoded_ip").alias("group_id"), count("*").alias("group_size")
    )
    download_counts = (
        join_lookup(downloads, components, ["encoded_ip"])
        .groupBy("component")
        .agg(
            count("*").alias("group_downloads"),
            count_distinct("user_agent", "episode_id", "download_day").alias(
                "merged_downloads"
            ),
        )
    )
    component_stats = component_sizes.join(download_counts, "component")
    return join_skewed(components.rows, component_stats, ["component"]).drop(
        "component"
    )
