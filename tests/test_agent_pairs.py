"""Tests for incremental user agent pair counts and their shuffle cost."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from podtally.operators.agent_pairs import count_incremental_agent_pairs
from podtally.streaming.agents import AgentPairStream
from tests.support import make_event, create_df, rows
from tests.workload import stages_run

PRESENCE_SCHEMA = "encoded_ip string, user_agent string, requests long"


def reference_agent_pairs(presence):
    pair_counts = Counter()
    for (ip_a, agent_a, count_a), (ip_b, agent_b, count_b) in combinations(presence, 2):
        if None not in (ip_a, agent_a, agent_b) and ip_a == ip_b and agent_a != agent_b:
            pair_counts[min(agent_a, agent_b), max(agent_a, agent_b)] += (
                count_a * count_b
            )
    return pair_counts


@pytest.mark.parametrize("options", [{}, {"tile_rows": 4}, {"tile_rows": 1}])
def test_pair_counts_handle_nulls_duplicates_and_skew(spark, options):
    rng = random.Random(6)
    agents = [None, "", *"abcdefghij"]
    addresses = ["gateway"] * 12 + [None, None, "", *map(str, range(20))]
    existing_rows, new_rows = (
        [
            (rng.choice(addresses), rng.choice(agents), rng.randint(1, 5))
            for _ in range(size)
        ]
        for size in (90, 30)
    )
    dfs = (
        spark.createDataFrame(presence, PRESENCE_SCHEMA)
        for presence in (existing_rows, new_rows)
    )
    actual = (
        count_incremental_agent_pairs(*dfs, **options)
        .groupBy("agent_a", "agent_b")
        .sum("event_pairs")
    )
    expected = reference_agent_pairs(existing_rows + new_rows) - reference_agent_pairs(
        existing_rows
    )
    assert rows(actual) == rows([(*pair, count) for pair, count in expected.items()])


def test_pairs_for_skewed_ip_are_distributed_across_partitions(spark):
    batch = spark.createDataFrame(
        [("gateway", f"Tuner/{n}", 1) for n in range(300)], PRESENCE_SCHEMA
    )
    pairs = count_incremental_agent_pairs(batch.limit(0), batch, tile_rows=20)
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300 * 299 // 2 > 4 * max(partition_sizes)


def test_batch_counts_avoid_redundant_shuffles(spark, out):
    requests = [
        make_event(encoded_ip=str(n), user_agent=x)
        for n in range(1_500)
        for x in "abcd"
    ]
    job = AgentPairStream(spark, out)
    with stages_run(spark) as stages:
        job._count(create_df(spark, "request_events", requests), 0)
    assert {pair.event_pairs for pair in job.result().collect()} == {1_500}
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3.5 * len(requests)
