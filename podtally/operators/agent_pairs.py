"""Co-occurrence counts of user agents by IP address, which hint at who uses which player.

Event pairs are never materialised: two agents with ``m`` and ``n`` events at an address have
``m * n`` pairs. Only one product per agent pair is computed, so cost scales with the output.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    inline,
    row_number,
    struct,
    when,
)

from podtally.operators.joins import join_tiled, join_skewed
from podtally.schemas import LISTENER_KEY
from podtally.sources.scratch import checkpoint_eagerly


def count_requests_by_address_and_agent(events: DataFrame) -> DataFrame:
    """Count ``requests`` per IP address and user agent."""
    return events.groupBy(*LISTENER_KEY).agg(count("*").alias("requests"))


def count_agent_pairs(events: DataFrame) -> DataFrame:
    """Count ``event_pairs`` for each ordered pair of distinct agents that share an address."""
    request_counts = checkpoint_eagerly(count_requests_by_address_and_agent(events))
    pairs = join_tiled(
        request_counts.toDF("encoded_ip", "agent_a", "requests_a"),
        request_counts.toDF("encoded_ip", "agent_b", "requests_b"),
        ["encoded_ip"],
        condition=expr("agent_a < agent_b"),
    )
    pair_counts = pairs.groupBy("agent_a", "agent_b").agg(
        expr("sum(requests_a * requests_b)").alias("event_pairs")
    )
    label = concat_ws("||", "agent_a", "agent_b").alias("pair_label")
    return symmetrise_pairs(pair_counts).select(
        "agent_a", "agent_b", label, "event_pairs"
    )


def count_incremental_agent_pairs(
    previous_counts: DataFrame, new_counts: DataFrame, tile_rows: int = 512
) -> DataFrame:
    """Compute the increase in ``event_pairs`` from adding ``new_counts`` to ``previous_counts``.

    Only pairs with a changed agent are generated. They are emitted per address, with
    ``agent_a < agent_b``. Addresses with up to ``tile_rows`` agents are paired within their
    partition; larger ones use a tiled join.
    """
    affected_counts = join_skewed(
        previous_counts,
        new_counts.select("encoded_ip").distinct(),
        ["encoded_ip"],
        "semi",
    )
    counts = affected_counts.selectExpr(
        *LISTENER_KEY, "requests AS before", "0L AS new"
    ).union(new_counts.selectExpr(*LISTENER_KEY, "0L", "requests"))
    agent_lists = checkpoint_eagerly(_collect_agents_by_address(counts, tile_rows))
    inline_a, inline_b = (
        inline("agents").alias(f"agent_{x}", f"before_{x}", f"new_{x}") for x in "ab"
    )
    small_groups = agent_lists.filter("NOT crowded")
    large_groups = agent_lists.filter("crowded")
    local_pairs = (
        small_groups.select("*", inline_a)
        .filter("new_a > 0")
        .select("agent_a", "new_a", inline_b)
    )
    tiled_pairs = join_tiled(
        large_groups.select("encoded_ip", inline_a)
        .filter("new_a > 0")
        .drop("before_a"),
        large_groups.select("encoded_ip", inline_b),
        ["encoded_ip"],
        tile_rows=tile_rows,
    )
    pairs = local_pairs.union(tiled_pairs.select(local_pairs.columns)).filter(
        "agent_a <> agent_b"
    )
    # If both agents changed, the pair appears twice, so count new_a * new_b in one direction only.
    return pairs.selectExpr(
        "least(agent_a, agent_b) AS agent_a",
        "greatest(agent_a, agent_b) AS agent_b",
        "new_a * (before_b + if(agent_a < agent_b, new_b, 0)) AS event_pairs",
    ).filter("event_pairs > 0")


def _collect_agents_by_address(counts: DataFrame, max_agents: int) -> DataFrame:
    """Collect each shared address's ``agents`` and their summed counts in one shuffle and sort.

    An address with more than ``max_agents`` is flagged ``crowded`` and gets one single-element
    array per agent instead.
    """
    # Pairing costs far more than the input size suggests, so stop AQE from coalescing partitions.
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    address_window = Window.partitionBy("encoded_ip")
    listener_window = Window.partitionBy(*LISTENER_KEY).orderBy("user_agent")
    sums = {name: F.sum(name).over(listener_window) for name in ("before", "new")}
    listener_counts = (
        counts.dropna(subset=LISTENER_KEY)
        .repartition(num_partitions, "encoded_ip")
        .withColumns({**sums, "copy": row_number().over(listener_window)})
        .filter("copy = 1")
        .withColumn("size", count("*").over(address_window))
        .filter("size > 1")
    )
    is_large_group = col("size") > max_agents
    entry = struct("user_agent", "before", "new")
    all_entries = collect_list(when(~is_large_group, entry)).over(address_window)
    agent_lists = listener_counts.select(
        "encoded_ip",
        is_large_group.alias("crowded"),
        when(is_large_group, array(entry)).otherwise(all_entries).alias("agents"),
        (col("user_agent") == F.min("user_agent").over(address_window)).alias(
            "is_first"
        ),
    )
    return agent_lists.filter("crowded OR is_first").drop("is_first")


def symmetrise_pairs(counts: DataFrame) -> DataFrame:
    """Expand each unordered pair count into one row per direction."""
    directions = "stack(2, agent_a, agent_b, agent_b, agent_a) AS (agent_a, agent_b)"
    return counts.selectExpr(directions, "event_pairs")
