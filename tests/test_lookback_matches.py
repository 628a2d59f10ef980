"""Check the latest lookback matches for generic user agents against a brute-force reference."""

import random

import pytest
from pyspark.sql.functions import col

from podtally.operators.lookback import find_latest_matches
from tests.support import rows
from tests.workload import stages_run

OBSERVATION_SCHEMA = "encoded_ip string, user_agent string, unix_time long"
LOOKBACK = 5


def generate_observations():
    rng = random.Random(2)
    agents = ["okhttp/3", "okhttp/4", "a", "b", "c", "", None]
    addresses = ["gateway"] * 8 + ["home", None]
    return [
        (rng.choice(addresses), rng.choice(agents), rng.randint(-90, 90))
        for _ in range(600)
    ]


def reference_matches(observations):
    non_null = [row for row in observations if None not in row]
    non_generic = [row for row in non_null if "okhttp" not in row[1]]
    for address, agent, time in non_null:
        candidates = [
            (ts, ua)
            for ip, ua, ts in non_generic
            if ip == address and 0 < time - ts < LOOKBACK
        ]
        if candidates and "okhttp" in agent:
            yield address, agent, time, *max(candidates)[::-1], len(
                {ua for _, ua in candidates}
            )


@pytest.mark.parametrize("task_rows", [1, 50, 50_000])
def test_sparse_and_dense_time_ranges_match_reference(spark, task_rows):
    observations = generate_observations()
    matches_df = find_latest_matches(
        spark.createDataFrame(observations, OBSERVATION_SCHEMA),
        LOOKBACK,
        task_rows=task_rows,
    )
    assert rows(matches_df) == rows(list(reference_matches(observations)))


def test_observations_are_shuffled_about_once(spark):
    observations = generate_observations()
    with stages_run(spark) as stages:
        assert find_latest_matches(
            spark.createDataFrame(observations, OBSERVATION_SCHEMA), LOOKBACK
        ).collect()
    assert (
        0
        < sum(stage.shuffleWriteRecords() for stage in stages)
        < 1.1 * len(observations)
    )


def test_recomputes_only_matches_near_new_observations(spark):
    observations = [
        ("home", ua, ts + gap)
        for ts in (0, 20)
        for gap, ua in ((0, "a"), (4, "okhttp"))
    ]
    matches_df = find_latest_matches(
        spark.createDataFrame(observations, OBSERVATION_SCHEMA),
        LOOKBACK,
        col("unix_time") == 0,
    )
    assert rows(matches_df) == [("home", "okhttp", 4, "a", 0, 1)]
