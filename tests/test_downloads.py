"""Example-based and property-based tests for the download counting rule."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from podtally.operators.downloads import (
    daily_downloads,
    get_rejected_groups,
    to_downloads,
)
from podtally.operators.rollups import count_by_hour, count_total
from podtally.sources.tables import read_table
from tests.support import make_event, get_final_plan, create_df, rows, format_unix_time


def make_range_event(start, end, **fields):
    return make_event(byte_range_start=start, byte_range_end=end, **fields)


def test_classifies_single_requests_by_method_and_byte_range(spark, rules):
    expected_reasons = {
        (None, None, "GET"): None,
        (0, 0, "get"): None,
        (0, None, "GET"): None,
        (9, 3, "GET"): None,
        (1, 0, "GET"): None,
        (-(2**31), 2**31 - 1, "GET"): None,
        (0, 1, "GET"): "probe_only",
        (700, 1, "GET"): "probe_only",
        (5, 5, "GET"): "no_bytes",
        (5, None, "GET"): "no_bytes",
        (None, None, "HEAD"): "no_get",
        (None, None, "GET "): "no_get",
    }
    requests = [
        make_range_event(*case[:2], http_method=case[2], episode_id=str(case))
        for case in expected_reasons
    ]
    events = create_df(spark, "request_events", requests)
    accepted = {row.episode_id: None for row in to_downloads(events, rules).collect()}
    rejected = {
        row.episode_id: row.reason
        for row in get_rejected_groups(events, rules).collect()
    }
    assert not accepted.keys() & rejected.keys()
    assert accepted | rejected == {
        str(case): reason for case, reason in expected_reasons.items()
    }


def test_download_uses_earliest_request_timestamp_regardless_of_method(spark, rules):
    head_request = make_event("2024-02-05T10:00:00.25+01:00", http_method="HEAD")
    requests = [make_event("2024-02-05T10:00:00Z"), head_request]
    download_id = hashlib.md5(b"home^Tuner/1^one.mp3").hexdigest()
    assert rows(to_downloads(create_df(spark, "request_events", requests), rules)) == [
        (
            download_id,
            "home",
            "Tuner/1",
            "2024-02-05T09:00:00.250000+00:00",
            "one.mp3",
            "Tuner",
        )
    ]


def test_distinct_keys_with_colliding_ids_are_not_deduplicated(spark, rules):
    requests = [
        make_event(encoded_ip="a^b", user_agent="c"),
        make_event(encoded_ip="a", user_agent="b^c"),
    ]
    downloads = to_downloads(
        create_df(spark, "request_events", requests), rules
    ).collect()
    assert len(downloads) == 2 and downloads[0].id == downloads[1].id


def test_hour_spanning_two_windows_produces_two_rows(spark, rules):
    events = create_df(
        spark,
        "request_events",
        [make_event("2024-02-05T00:29:59Z"), make_event("2024-02-05T00:30:00Z")],
    )
    assert rows(count_by_hour(to_downloads(events, rules, 1_800), 1_800)) == [
        ("2024-02-04T00:30:00+00:00", "2024-02-05T00:00:00+00:00", 1),
        ("2024-02-05T00:30:00+00:00", "2024-02-05T00:00:00+00:00", 1),
    ]


def test_total_is_empty_without_downloads(spark, rules):
    events = create_df(
        spark,
        "request_events",
        [make_event(user_agent="Crawler/1"), make_event("yesterday")],
    )
    assert rows(count_total(to_downloads(events, rules))) == []


def test_plan_uses_partial_aggregation_and_single_shuffle(spark, sample_folder, rules):
    events = read_table(spark, sample_folder, "request_events")
    plan = get_final_plan(to_downloads(events, rules))
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_min" in plan
    assert (
        plan.count("RLIKE") == 1
    ), "times are parsed once, and no agent is matched per event"
    assert "delivered_at" not in plan and "Python" not in plan
    assert "PushedFilters: [In(http_method" in get_final_plan(
        daily_downloads(events, rules)
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    requests=st.lists(
        st.tuples(st.sampled_from("ab"), st.integers(-200_000, 200_000)), min_size=5
    ),
    shift=st.integers(-(10**6), 10**6),
    partitions=st.integers(1, 5),
)
def test_count_is_invariant_to_duplicates_order_and_time_shift(
    spark, rules, requests, shift, partitions
):
    expected = len({(address, unix_time // 86_400) for address, unix_time in requests})
    shifted = [
        make_event(format_unix_time(unix_time + shift), encoded_ip=address)
        for address, unix_time in requests
    ]
    events = create_df(spark, "request_events", shifted + shifted[::-2]).repartition(
        partitions
    )
    assert to_downloads(events, rules, offset=shift).count() == expected
