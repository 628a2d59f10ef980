"""Tests for predicate pushdown in incremental queries and shuffles in download counting."""

import re

import pytest

from podtally.jobs import ingest
from podtally.jobs.merge import DownloadTable
from podtally.operators.players import RuleList
from podtally.plans import counting, preparation
from podtally.session import temporary_settings
from podtally.sources.record_files import RecordFiles


@pytest.fixture
def plans_of(spark, sample_folder, monkeypatch):
    """Return a query runner that captures a DataFrame argument's plan on each call to a function."""

    def capture_plans(query, target, func_name, arg_index):
        original, plans = getattr(target, func_name), []

        def record_plan(*args, **kwargs):
            plans.append(
                args[arg_index]._jdf.queryExecution().executedPlan().toString()
            )
            return original(*args, **kwargs)

        monkeypatch.setattr(target, func_name, record_plan)
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            query(spark, sample_folder)
        return plans

    return capture_plans


def get_pushed_filters(plan):
    return " ".join(re.findall(r"PushedFilters: \[(.*)\], ReadSchema", plan))


def test_delivery_time_bounds_are_pushed_down(plans_of):
    plans = plans_of(
        counting.merge_delivered_downloads, DownloadTable, "merge_events", 1
    )
    bounds = [
        re.findall(r"(Less|Greater)Than\w*\(delivered_at", get_pushed_filters(plan))
        for plan in plans
    ]
    assert bounds == [["Less"], ["Greater", "Less"], ["Greater"]]


def test_ingest_scans_only_time_range_of_new_uploads(plans_of):
    plans = plans_of(preparation.ingest_new_uploads, ingest, "screen_uploads", 0)
    lower_bounds = [
        re.search(r"GreaterThanOrEqual\(received_at,([^)]+)", get_pushed_filters(plan))[
            1
        ]
        for plan in plans
    ]
    assert lower_bounds == sorted(set(lower_bounds)) and len(lower_bounds) == 3


def test_backfill_indexes_only_agents_in_its_date_range(plans_of):
    full_plan, backfill_plan = plans_of(
        counting.backfill_rule_update, RuleList, "for_traffic", 1
    )
    assert "event_time" not in get_pushed_filters(full_plan)
    assert "GreaterThanOrEqual(event_time,2024-02-29)" in get_pushed_filters(
        backfill_plan
    )


def test_bots_are_filtered_before_shuffle(plans_of):
    (plan,) = plans_of(counting.download_records, RecordFiles, "write", 1)
    post_shuffle, pre_shuffle = plan.split("Exchange hashpartitioning")
    assert "OR isnull(event_ts" in pre_shuffle and "LeftAnti" not in post_shuffle


def test_all_time_counts_push_down_http_method_filter(spark, sample_folder):
    plan = (
        counting.downloads_by_app(spark, sample_folder)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "In(http_method" in plan.toString()
