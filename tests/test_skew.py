"""Check skew handling for hot keys against brute-force reference results."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from podtally.operators.components import connected_components
from podtally.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    join_tiled,
    join_lookup,
    join_salted,
    join_skewed,
)
from podtally.operators.lookback import with_earlier_agents
from podtally.operators.overlap import find_top_overlaps
from podtally.operators.rolling import find_rolling_downloads
from podtally.session import temporary_settings
from tests.support import make_event, get_final_plan, create_df, rows, format_unix_time

SMALL_CLUSTER_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    "spark.sql.shuffle.partitions": "32",
}


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 997) AS key"
    )
    with temporary_settings(spark, SMALL_CLUSTER_CONFIG):
        joined_df = join_skewed(facts_df, facts_df.groupBy("key").count(), ["key"])
        totals_df = joined_df.groupBy("key").agg(
            F.sum("id"), F.max("count") == F.count("*")
        )
        assert "skew=true" in get_final_plan(totals_df)
        assert all(row[2] for row in totals_df.collect())


def test_lookup_is_broadcast_only_within_size_limit(spark):
    keys_df = spark.range(100)
    lookup = Lookup.of_table(keys_df.selectExpr("id", "repeat('x', 1000) AS text"))
    assert 100_000 < lookup.size < 120_000
    for limit, strategy in (
        (lookup.size, "BroadcastHashJoin"),
        (lookup.size - 1, "SortMergeJoin"),
    ):
        with temporary_settings(
            spark, SMALL_CLUSTER_CONFIG | {BROADCAST_LIMIT_SETTING: str(limit)}
        ):
            assert strategy in get_final_plan(join_lookup(keys_df, lookup, ["id"]))


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 6_400, 1, 64).selectExpr("id div 6400 AS key")
    lookup_df = spark.range(2).selectExpr("id AS key", "id + 7 AS value")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_salted(
            duplicates_df,
            lookup_df,
            ["key"],
            ways=lookup_df.selectExpr("key", "64 AS ways"),
        )
        partitions = joined_df.groupBy(spark_partition_id(), "value").count().collect()
    assert {row.value for row in partitions} == {7}
    assert (
        sum(row["count"] for row in partitions)
        == 6_400
        > 3 * max(row["count"] for row in partitions)
    )


def test_tiled_join_distributes_hot_key_pairs_across_partitions(spark):
    left_df = spark.range(330).selectExpr("if(id < 300, 0, id div 3) AS key", "id AS a")
    pairs_df = join_tiled(left_df, left_df.toDF("key", "b"), ["key"], tile_rows=20)
    partitions = pairs_df.groupBy(spark_partition_id()).count().collect()
    assert (
        sum(row["count"] for row in partitions)
        == pairs_df.distinct().count()
        == 300**2 + 10 * 3**2
    )
    assert max(row["count"] for row in partitions) < 300**2 / 4


@pytest.mark.parametrize("task_rows", [8, 50_000])
def test_lookback_on_skewed_buckets_matches_reference(spark, task_rows):
    rng, lookback = random.Random(4), 5
    observations = [
        (f"agent {rng.randrange(9)}", rng.choice([*range(-12, 12), 30]))
        for _ in range(250)
    ]
    observations += [("okhttp", ts) for ts in range(-15, 40)]
    expected = [
        (
            agent,
            format_unix_time(ts),
            [
                (other_agent, other_ts)
                for other_agent, other_ts in sorted(
                    observations, key=lambda pair: pair[::-1], reverse=True
                )
                if other_agent not in (agent, "okhttp") and 0 < ts - other_ts < lookback
            ],
        )
        for agent, ts in observations
    ]
    requests = [
        make_event(format_unix_time(ts), user_agent=agent) for agent, ts in observations
    ]
    actual_df = with_earlier_agents(
        create_df(spark, "request_events", requests), lookback, task_rows
    )
    assert rows(actual_df.select("user_agent", "event_time", "ip_user_agents")) == rows(
        expected
    )


@pytest.mark.parametrize("group_rows", [3, 10_000])
def test_pruning_does_not_change_rolling_downloads(spark, rules, group_rows):
    rng, day_micros = random.Random(3), 86_400 * 10**6
    times_by_ip = {"rare": [0, day_micros - 1, day_micros]}
    for jitter in (3, 30_000, 40 * 10**6, 2 * 3_600 * 10**6, day_micros):
        days = [n for n in range(-5, 25) if rng.random() < 0.85]
        times_by_ip[f"within {jitter}"] = [
            rng.choice(days) * day_micros + rng.randrange(-jitter, jitter)
            for _ in range(600)
        ]

    def format_micros(micros):
        return (
            datetime(1970, 1, 1) + timedelta(microseconds=micros)
        ).isoformat() + "+00:00"

    expected = Counter()
    for ip, timestamps in times_by_ip.items():
        window_start = min(timestamps)
        for ts in sorted(timestamps):
            window_start = ts if ts >= window_start + day_micros else window_start
            expected[ip, format_micros(window_start)] += 1
    requests = [
        make_event(format_micros(ts), encoded_ip=ip)
        for ip in times_by_ip
        for ts in times_by_ip[ip]
    ]
    actual_df = find_rolling_downloads(
        create_df(spark, "request_events", requests), rules, group_rows
    )
    assert rows(actual_df.select("encoded_ip", "opened_at", "fetches")) == rows(
        [(*key, count) for key, count in expected.items()]
    )


@pytest.mark.parametrize(
    "seed, wide_above, listeners", [(1, 3, 400), (2, 12, 300), (3, 3, 8)]
)
def test_overlaps_with_high_fanout_listeners_match_reference(
    spark, seed, wide_above, listeners
):
    rng = random.Random(seed)
    shows = rng.sample(range(-50, 400), 150)
    shows_by_listener = [
        set(rng.choices(shows, [1 / rank for rank in range(1, 151)], k=size))
        for size in rng.choices([1, 2, 3, 8, 30], k=listeners)
    ]
    shows_by_listener += [set(rng.sample(shows, size)) for size in (140, 100, 70, 70)]
    overlap_counts = defaultdict(Counter)
    for listener_shows in shows_by_listener:
        for show, other_show in permutations(listener_shows, 2):
            overlap_counts[show][other_show] += 1
    expected = [
        (show, other_show, counts[other_show], rank)
        for show, counts in overlap_counts.items()
        for rank, other_show in enumerate(
            sorted(counts, key=lambda s: (-counts[s], s))[:3], 1
        )
    ]
    audience_rows = [
        {"encoded_ip": str(listener), "user_agent": "a", "show_id": show}
        for listener, listener_shows in enumerate(shows_by_listener)
        for show in listener_shows
    ]
    actual_df = find_top_overlaps(
        spark.createDataFrame(pa.Table.from_pylist(audience_rows)), 3, wide_above
    )
    assert rows(
        actual_df.select("show_id", "other_show_id", "shared", "place")
    ) == rows(expected)


def test_connected_components_of_path_star_and_single_edge(spark):
    path_nodes = random.Random(5).sample(range(1_000), 1_000)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1_000, n) for n in range(1_001, 1_500)),
        (2_000, 2_001),
    ]
    edge_table = pa.Table.from_pylist([{"a": a, "b": b} for a, b in edges])
    components = connected_components(spark.createDataFrame(edge_table)).groupBy(
        "component"
    )
    assert rows(components.agg(F.min("node"), F.count("*")).drop("component")) == [
        (0, 1_000),
        (1_000, 500),
        (2_000, 2),
    ]
