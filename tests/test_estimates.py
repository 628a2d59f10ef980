"""Tests for sketch accuracy against exact counts and model quality on held-out data."""

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from podtally.models.agent_families import cluster_unknown_agents
from podtally.models.bots import build_client_features, score_clients
from podtally.models.fraud import score_downloads
from podtally.operators.fields import select_request_fields
from podtally.plans import estimates
from podtally.plans.statements import with_definitions
from podtally.reports.estimates import estimate_daily_downloads, build_download_sketches
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_event,
    create_df,
    format_unix_time,
)


def run_reference_query(folder, sql):
    return connect_duckdb(folder).sql(with_definitions(sql)).fetchall()


def test_sketches_stay_small_and_deduplicate_overlapping_batches(spark, rules):
    def build_batch_sketches(first_id, last_id):
        template = create_df(spark, "request_events", [make_event()])
        listeners = template.withColumn(
            "n", explode(sequence(lit(first_id), lit(last_id)))
        )
        return build_download_sketches(
            listeners.withColumn("encoded_ip", F.hex("n")), rules
        )

    sketches = build_batch_sketches(1, 150_000).union(
        build_batch_sketches(100_001, 250_000)
    )
    assert all(len(row.sketch) < 70_000 for row in sketches.collect())
    assert abs(estimate_daily_downloads(sketches).first()[1] - 250_000) < 0.02 * 250_000


def test_heavy_hitters_match_exact_values_meeting_frequency_threshold(spark, folder):
    events = pq.read_table(f"{folder}/request_events.parquet")
    expected = [
        (attribute, value, request_count)
        for attribute in ("encoded_ip", "user_agent", "episode_id")
        for value, request_count in Counter(events[attribute].to_pylist()).items()
        if request_count * 500 >= len(events)
    ]
    assert_same_rows(estimates.approx_heavy_hitters(spark, folder), expected)


def test_delay_percentiles_are_within_rank_error(spark, folder):
    delays = dict(
        run_reference_query(
            folder,
            """-- uses: timed_events
            SELECT event_day, list_sort(list(epoch(date_trunc('second', delivered_at)) - unix_time))
            FROM timed_events
            GROUP BY event_day""",
        )
    )
    actual = estimates.approx_delivery_delay(spark, folder).collect()
    assert {row[:2] for row in actual} == {
        (day, len(values)) for day, values in delays.items()
    }
    for day, request_count, *percentiles in actual:
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            assert value in delays[day]
            assert (
                bisect_left(delays[day], value)
                <= (quantile + 0.005) * request_count + 1
            )
            assert (
                bisect_right(delays[day], value)
                >= (quantile - 0.005) * request_count - 1
            )


def test_single_class_training_data_gives_neutral_bot_scores(spark, rules):
    events = create_df(
        spark, "request_events", [make_event(encoded_ip=str(n)) for n in range(9)]
    )
    assert {row.bot_score for row in score_clients(events, rules).collect()} == {0.5}


def test_forecast_outperforms_first_day_baseline(spark, sample_folder):
    episodes = estimates.first_week_forecast(spark, sample_folder).collect()
    holdout = [row for row in episodes if row.held_out and row.first_week is not None]
    mae = mean(abs(row.forecast - row.first_week) for row in holdout)
    assert len(holdout) >= 50
    assert mae < 0.7 * mean(row.first_week - row.first_day for row in holdout)


def test_unknown_agents_cluster_by_product_not_platform(spark, rules):
    templates = {
        "larkcast": [
            "Larkcast/{v} Net/{v} {os}/9",
            "LARKCAST/{v}",
            "Larkcast/{v} id/0badc0de{v}",
        ],
        "mossfm": ["Runtime/{v} ({os}; model 7; MossFM {v})"],
        "pebble": ["Runtime/{v} ({os}; model 8; Pebble {v})"],
        "ivybot": ["Browser/5 (robot; IvyBot/{v}; +https://ivy.example/about)"],
        "fern": ["Browser/5 ({os} 9; like Engine) Fern/{v}"],
        "=(*)": ["(*)"],
        None: [
            "Tuner/{v} Net/{v} {os}/9",
            "Browser/5 ({os} 9; like Engine) TunerKit",
            "",
        ],
    }
    expected = {
        template.format(v=version, os=os_name): family
        for family in templates
        for template in templates[family]
        for version in ("1", "23")
        for os_name in ("Tide", "Wrist")
    }
    events = create_df(
        spark, "request_events", [make_event(user_agent=agent) for agent in expected]
    )
    actual = cluster_unknown_agents(events, rules).collect()
    assert {row.user_agent: row.family for row in actual} == {
        a: f for a, f in expected.items() if f
    }
    for row in actual:
        matched = {
            agent for agent in expected if re.search(row.proposed_pattern, agent)
        }
        assert matched == {
            agent for agent, family in expected.items() if family == row.family
        }


def test_client_features_count_all_distinct_active_days(spark):
    days = [*range(200), 256, 320]
    events = create_df(
        spark,
        "request_events",
        [make_event(format_unix_time(86_400 * day)) for day in days * 2],
    )
    assert round(math.exp(build_client_features(events).first().features[1])) == len(
        days
    )


def test_fraud_scores_separate_purchased_downloads_from_release_and_gateway_traffic(
    spark, rules, datacenters
):
    # All traffic here is synthetic, including the fraud campaigns.
    rng = random.Random(2)
    start = 1_707_091_200
    log_records = []

    def add_request(address, agent, episode_id, window_seconds, offset_seconds=0):
        log_records.append(
            {
                "ip_address": address,
                "user_agent": agent,
                "http_method": "GET",
                "started_at": format_unix_time(
                    start + offset_seconds + rng.randrange(window_seconds)
                ),
                "enclosure_url": episode_id,
            }
        )

    for n in range(300):
        add_request(f"30.{n % 250}.{n // 250}.9", f"Tuner/{n % 9}", "release", 3_600)
        add_request("40.0.0.1", f"okhttp/{n % 20}", f"back-catalog-{n % 23}", 86_400)
        add_request(f"41.0.0.{n % 200}", f"Tuner/{n}", f"back-catalog-{n % 23}", 86_400)
    for n in range(40):
        add_request(f"50.1.1.{n}", f"Tuner/{n % 3}", "bought-by-address", 2_400)
        add_request("60.1.1.1", f"Tuner/{n}", "bought-by-agent", 2_400)
        add_request(f"::ffff:{70 + n}.1.2.3", "Tuner/1", "mapped-listeners", 600)
    for n in range(500):
        add_request(f"120.{n % 250}.{n // 250}.9", "Tuner/1", "bought-everywhere", 600)
    for n in range(48):
        add_request(
            f"130.1.1.{n}",
            f"Tuner/{n % 9}",
            "bought-slowly",
            60,
            offset_seconds=3_600 * n,
        )
    requests = select_request_fields(
        create_df(spark, "access_log", log_records), {"started_at": "timestamp"}
    )
    scores = defaultdict(list)
    catalog = create_df(
        spark, "episode_catalog", [{"episode_id": "release", "show_id": 1}]
    )
    for row in score_downloads(requests, datacenters, rules, catalog).collect():
        scores[row.episode_id.startswith("bought")].append(row.fraud_score)
        assert "." not in row.encoded_ip + row.network
    assert (len(scores[True]), len(scores[False])) == (628, 940)
    assert 0 <= min(scores[False]) <= max(scores[False]) < 0.3
    assert 0.6 < min(scores[True]) <= max(scores[True]) <= 1
