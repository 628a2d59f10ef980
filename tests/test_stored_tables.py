"""Tests for idempotency and crash recovery of incrementally updated tables."""

from datetime import date
from itertools import count

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from podtally.jobs.backfill import DownloadArchive
from podtally.jobs.compact import EventStore
from podtally.jobs.ingest import UploadStore
from podtally.jobs.merge import DownloadTable
from podtally.operators.downloads import to_downloads
from podtally.operators.players import RuleList
from podtally.sources.batch_log import BatchLog
from podtally.sources.folders import Location
from podtally.sources.merged_table import MergedTable
from podtally.sources.scratch import get_checkpoint_folder, scratch_path
from tests.support import (
    SimulatedCrash,
    make_event,
    get_file_mtimes,
    get_final_plan,
    create_df,
    rows,
    stopping_at,
    make_upload,
)


def test_scratch_paths_are_unique_and_under_checkpoint_folder(spark):
    assert scratch_path(spark, "a").startswith(get_checkpoint_folder(spark))
    assert scratch_path(spark, "a") != scratch_path(spark, "a")


@pytest.mark.parametrize("day", ["day", None])
@pytest.mark.parametrize("finished_steps", [0, 1], ids=["appending", "compacting"])
def test_upsert_applies_batch_exactly_once_after_crash(spark, out, day, finished_steps):
    table = MergedTable(spark, out, "day date, n long", {"n": F.sum}, day, fan_in=2)
    changes_df = spark.createDataFrame(pa.table({"day": [date(2024, 2, 5)], "n": [1]}))
    table.upsert(changes_df, 0)
    step_counter = count()
    with stopping_at(
        Location, "replace_text", lambda *_: next(step_counter) == finished_steps
    ):
        with pytest.raises(SimulatedCrash):
            table.upsert(changes_df, 1)
    assert rows(table.read()) == [(date(2024, 2, 5), 1 + finished_steps)]
    for batch_id in (1, 1, 0):
        table.upsert(changes_df, batch_id)
    assert rows(table.read()) == rows(table.deltas()) == [(date(2024, 2, 5), 2)]


def test_compaction_limits_delta_count_and_preserves_reader_snapshot(spark, out):
    table = MergedTable(spark, out, "n long, day date", {"n": F.sum}, "day", fan_in=3)
    days = [date(2024, 2, 5), date(2024, 2, 6)]
    for batch_id in range(10):
        snapshot_df = table.read()
        changes = pa.table({"day": [days[0], days[batch_id % 2]], "n": [1, 1]})
        table.upsert(spark.createDataFrame(changes), 9 - batch_id)
        assert sum(row.n for row in snapshot_df.collect()) == 2 * batch_id
    assert rows(table.read()) == [(15, days[0]), (5, days[1])]
    assert rows(table.deltas().groupBy("day").count()) == [(days[0], 2), (days[1], 3)]


def test_merge_is_idempotent_and_skips_unaffected_partitions(spark, rules, out):
    def merge(batch_id, *requests):
        table = DownloadTable(spark, out)
        table.merge_events(
            create_df(spark, "request_events", requests), batch_id, rules
        )
        return rows(table.downloads().select("event_time", "counted_at"))

    other_day_row = ("2024-02-01T10:00:00+00:00", "2024-02-05T12:00:00+00:00")
    head_request = make_event("2024-02-05T09:00:00Z", http_method="HEAD")
    assert merge(0, head_request, make_event("2024-02-01T10:00:00Z")) == [other_day_row]
    mtimes_before = get_file_mtimes(f"{out}/table/window_day=2024-02-01")

    late_request = make_event("2024-02-05T10:00:00Z", delivered="2024-02-07T00:00:00")
    expected = [
        other_day_row,
        ("2024-02-05T09:00:00+00:00", "2024-02-07T00:00:00+00:00"),
    ]
    assert (
        merge(1, late_request)
        == merge(1, late_request)
        == merge(2, late_request)
        == expected
    )
    assert (
        mtimes_before
        and get_file_mtimes(f"{out}/table/window_day=2024-02-01") == mtimes_before
    )


def test_ingest_recovers_from_crash_between_event_and_ledger_writes(
    spark, datacenters, out
):
    def ingest(*uploads):
        UploadStore(spark, out).ingest(
            create_df(spark, "log_uploads", uploads), None, datacenters, "s"
        )

    store = UploadStore(spark, out)
    ingest(make_upload(5, "a"))
    with stopping_at(
        BatchLog, "write", lambda log, df, batch_id: "outcome" in df.columns
    ):
        with pytest.raises(SimulatedCrash):
            ingest(make_upload(5, "a"), make_upload(6, "b"))
    assert rows(store.events().select("episode_id")) == [("a",)]

    all_uploads = (
        make_upload(5, "a"),
        make_upload(6, "b"),
        make_upload(1, "a"),
        make_upload(7, "c"),
    )
    ingest(*all_uploads)
    assert rows(store.events().select("upload_id", "episode_id")) == [
        (5, "a"),
        (6, "b"),
        (7, "c"),
    ]
    duplicates_df = store.ledger().filter("outcome = 'duplicate'")
    assert rows(duplicates_df.select("upload_id", "duplicate_of")) == [(1, 5)]

    mtimes_before = get_file_mtimes(out)
    ingest(*all_uploads)
    assert get_file_mtimes(out) == mtimes_before


def test_backfill_overwrites_from_effective_date_even_with_empty_result(
    spark, rules, out
):
    requests = [
        make_event("2024-02-29T23:59:59Z"),
        make_event("2024-03-01T03:00:00+05:00", episode_id="still-february"),
        make_event("2024-02-29T20:00:00-05:00", user_agent="Crawler/1"),
        make_event("2024-03-02T10:00:00Z"),
    ]
    events_df = create_df(spark, "request_events", requests)
    archive = DownloadArchive(spark, out)
    archive.recount(events_df, rules, "old")
    february_mtimes = get_file_mtimes(f"{out}/downloads/download_day=2024-02-29")

    def backfill(bot_pattern):
        rules_df = create_df(
            spark,
            "agent_rules",
            [{"rule_no": 1, "user_agents": [bot_pattern], "bot": True}],
        )
        archive.recount(
            events_df, RuleList(rules_df), "new", effective=date(2024, 3, 1)
        )
        return rows(archive.read().selectExpr("string(download_day)", "rule_list"))

    february_rows = [("2024-02-29", "old")] * 2
    assert (
        backfill("Tuner")
        == backfill("Tuner")
        == [*february_rows, ("2024-03-01", "new")]
    )
    assert backfill(".") == february_rows
    assert (
        get_file_mtimes(f"{out}/downloads/download_day=2024-02-29") == february_mtimes
    )


def test_event_store_deduplicates_partitions_and_quarantines_events(spark, rules, out):
    requests = [
        make_event("2024-02-05T10:00:00Z", delivered="2024-02-09T00:00:00"),
        make_event("2024-02-05T11:00:00+01:00"),
        make_event("2024-02-05T10:00:00Z", byte_range_start=0),
        make_event("2024-02-06T10:00:00Z"),
        make_event("never"),
    ]
    events_df = create_df(spark, "request_events", requests)
    store = EventStore(spark, out)
    store.rewrite(events_df)
    single_day_df = store.read(date(2024, 2, 5), date(2024, 2, 5))
    assert rows(single_day_df.select("byte_range_start", "copies")) == [
        (0, 1),
        (None, 2),
    ]
    assert "PartitionFilters: [isnotnull(event_day" in get_final_plan(single_day_df)
    assert rows(store.quarantined().select("event_time")) == [("never",)]
    assert rows(to_downloads(store.read(), rules)) == rows(
        to_downloads(events_df, rules)
    )

    store.rewrite(create_df(spark, "request_events", requests[3:4]))
    assert (store.read().count(), store.quarantined().count()) == (1, 0)
