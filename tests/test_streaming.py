"""Test streaming jobs with late events, restarts and failures. IPs and salts are synthetic."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from podtally.errors import PodtallyError
from podtally.operators.players import with_player
from podtally.sources.folders import Location
from podtally.sources.tables import stream_table
from podtally.streaming.agents import AgentPairStream, LookbackStream
from podtally.streaming.counts import HourlyStream, RunningTotalsStream
from podtally.streaming.downloads import (
    ClosedDayStream,
    DownloadStream,
    FinalDownloadStream,
)
from podtally.streaming.prepare import RequestStream, UploadStream
from podtally.streaming.replay import replay
from tests.support import (
    create_arrow_table,
    make_event,
    get_file_mtimes,
    create_df,
    rows,
    count_rows_written,
    stopping_at,
    format_unix_time,
    make_upload,
)


class StreamHarness:
    """Write Parquet batches to an input directory and run a streaming job over them."""

    def __init__(self, job, table="request_events"):
        self.job = job
        self._table = table
        self._numbers = count()
        self._inbox = Path(job.folder).with_name("inbox")
        self._inbox.mkdir()
        self.stream = stream_table(job.spark, str(self._inbox), table)

    def arrive(self, *records):
        path = self._inbox / f"{next(self._numbers)}.parquet"
        pq.write_table(create_arrow_table(self._table, records), path)

    def deliver(self, *records):
        self.arrive(*records)
        return self.catch_up()

    def catch_up(self):
        self.job.catch_up(self.stream)
        return rows(self.job.result())

    def deliver_twice(self, query_name, *records):
        """Process a batch, then retry it and assert that the result is unchanged.

        Simulates a failure between the sink write and Spark's checkpoint commit.
        """
        first_result = self.deliver(*records)
        commits_dir = Path(self.job.folder, "checkpoints", query_name, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)
        assert self.catch_up() == first_result
        assert (commits_dir / f"{last_batch_id}").exists()
        return first_result

    def state_rows(self, query_name):
        checkpoint = Path(self.job.folder, "checkpoints", query_name)
        reader = self.job.spark.read.format("statestore")
        return sum(
            reader.load(str(checkpoint), operatorId=operator.name).count()
            for operator in (checkpoint / "state").iterdir()
        )


def test_late_request_moves_a_download_to_an_earlier_hour(spark, rules, out):
    harness = StreamHarness(HourlyStream(spark, out, rules))
    assert harness.deliver(make_event("2024-02-05T09:10:00Z", http_method="HEAD")) == []
    assert harness.deliver(make_event("2024-02-05T10:00:00Z")) == [
        ("2024-02-05T09:00:00+00:00", 1)
    ]
    probe = make_event("2024-02-05T07:00:00Z", "2025-01-01T00:00:00", byte_range_end=1)
    assert harness.deliver_twice("counts", probe) == [("2024-02-05T07:00:00+00:00", 1)]


def test_totals_recover_from_failure_during_publish(spark, rules, out):
    harness = StreamHarness(
        RunningTotalsStream(spark, out, rules, allowed_lateness=86_400)
    )
    assert ("count", "", 1) in harness.deliver(make_event(), make_event())
    with stopping_at(
        Location, "replace_text", lambda file, text: "manifest" in file.path
    ):
        with pytest.raises(StreamingQueryException):
            harness.deliver(make_event(), make_event(encoded_ip="work"))
    assert ("count", "", 2) in harness.catch_up()
    assert ("count", "", 3) in harness.deliver_twice(
        "counts", make_event(encoded_ip="train")
    )
    assert harness.deliver(
        make_event(encoded_ip="work"), make_event(encoded_ip="train")
    ) == [
        ("apps", "Tuner", 3),
        ("count", "", 3),
        ("episodes", "one.mp3", 3),
    ]


def deliver_around_day_close(harness, query_name):
    harness.deliver(
        make_event(), make_event("2031-01-01T00:00:00Z", encoded_ip="fast-clock")
    )
    harness.deliver_twice(
        query_name, make_event(delivered="2024-02-06T01:09:59", encoded_ip="in-time")
    )
    harness.deliver(make_event(delivered="2024-02-06T01:10:00", encoded_ip="too-late"))


def test_downloads_include_open_windows_and_exclude_late_events(spark, rules, out):
    harness = StreamHarness(
        DownloadStream(spark, out, rules, offset=3_600, allowed_lateness=600)
    )
    deliver_around_day_close(harness, "downloads")
    assert rows(harness.job.result().select("encoded_ip", "window_start")) == [
        ("fast-clock", "2030-12-31T01:00:00+00:00"),
        ("home", "2024-02-05T01:00:00+00:00"),
        ("in-time", "2024-02-05T01:00:00+00:00"),
    ]


def test_allowed_lateness_bounds_state_and_clock_skew_does_not_close_windows(
    spark, rules, out
):
    harness = StreamHarness(
        FinalDownloadStream(spark, out, rules, offset=3_600, allowed_lateness=600)
    )
    deliver_around_day_close(harness, "closed")
    assert rows(harness.job.result().select("encoded_ip")) == [("home",), ("in-time",)]
    assert rows(harness.job.late_events().select("encoded_ip")) == [("too-late",)]
    assert harness.state_rows("closed") == 1


def test_day_is_written_once_when_delivery_time_passes_day_end(spark, rules, out):
    harness = StreamHarness(ClosedDayStream(spark, out, rules))
    early_event = make_event("2024-02-06T00:02:00Z", "2024-02-05T23:55:00")
    assert harness.deliver(make_event(), early_event) == []
    on_time_event = make_event(
        delivered="2024-02-05T23:59:59.999999", encoded_ip="work"
    )
    late_event = make_event(delivered="2024-02-06T00:00:00", encoded_ip="train")
    assert harness.deliver_twice("closed", on_time_event, late_event) == [
        (date(2024, 2, 5), 2, 1)
    ]
    assert rows(harness.job.late_events().select("encoded_ip")) == [("train",)]
    assert harness.state_rows("closed") == 1

    harness.job.end_feed()
    assert harness.catch_up() == [(date(2024, 2, 5), 2, 1), (date(2024, 2, 6), 1, 0)]


@pytest.mark.parametrize("kind", [ClosedDayStream, FinalDownloadStream, HourlyStream])
def test_event_read_after_window_close_is_routed_to_late_events(
    spark, rules, out, kind
):
    options = {} if kind is ClosedDayStream else {"allowed_lateness": 0}
    harness = StreamHarness(kind(spark, out, rules, **options))
    before = harness.deliver(
        make_event(), make_event("2024-02-06T00:00:01Z", "2024-02-06T00:00:02")
    )
    after = harness.deliver(
        make_event(delivered="2024-02-05T23:59:59", encoded_ip="slow")
    )
    assert after == ([(date(2024, 2, 5), 1, 1)] if kind is ClosedDayStream else before)
    assert rows(harness.job.late_events().select("encoded_ip")) == [("slow",)]


EVENT_JOBS = {
    "downloads": DownloadStream,
    "final": FinalDownloadStream,
    "closed days": ClosedDayStream,
    "hourly": HourlyStream,
    "totals": RunningTotalsStream,
    "look-back": lambda spark, folder, rules: LookbackStream(spark, folder),
    "pairs": lambda spark, folder, rules: AgentPairStream(spark, folder),
}


def make_request_pairs(indices):
    """Build an app request followed by a system player request per index, in 200-second steps."""
    return [
        make_event(
            time,
            time[:19],
            encoded_ip=f"home {n}",
            user_agent=agent,
            episode_id=f"{n}.mp3",
        )
        for n in indices
        for delay, agent in enumerate((f"Tuner/{n}", "okhttp/4"))
        for time in [format_unix_time(1_707_091_200 + 200 * n + delay)]
    ]


@pytest.mark.parametrize("name", EVENT_JOBS)
def test_live_stream_resumes_after_replay(spark, rules, tmp_path, name):
    past_events = make_request_pairs([0, 300, 600])
    live_events = make_request_pairs([700])
    job = EVENT_JOBS[name](spark, f"{tmp_path}/live", rules)
    replay(
        job,
        create_df(spark, "request_events", past_events),
        "delivered_at",
        batches=2,
        end_feed=False,
    )
    job.end_feed()
    baseline_job = EVENT_JOBS[name](spark, f"{tmp_path}/at-once", rules)
    expected_df = replay(
        baseline_job,
        create_df(spark, "request_events", past_events + live_events),
        "delivered_at",
        batches=1,
    )
    assert StreamHarness(job).deliver(*live_events) == rows(expected_df)


def test_rejects_mismatched_checkpoints(spark, out):
    harness = StreamHarness(AgentPairStream(spark, out))
    harness.deliver(make_event())
    Path(out, "checkpoints").rename(Path(out, "mislaid"))
    with pytest.raises(PodtallyError, match="checkpoints"):
        harness.deliver(make_event())


@pytest.mark.parametrize(
    "name, new_rows, changes",
    [("downloads", 2, 2), ("totals", 1, 4), ("look-back", 1, 3), ("pairs", 2, 3)],
)
def test_incremental_batch_writes_only_changed_rows(
    spark, rules, out, name, new_rows, changes
):
    harness = StreamHarness(EVENT_JOBS[name](spark, out, rules))
    history = harness.deliver(*make_request_pairs(range(1_000)))
    mtimes_before = get_file_mtimes(out)
    assert (
        len(harness.deliver(*make_request_pairs([1_000])))
        == len(history) + new_rows
        > 1_000
    )
    assert count_rows_written(out, mtimes_before) == changes


def test_lookback_matches_out_of_order_events_across_midnight(spark, out):
    harness = StreamHarness(LookbackStream(spark, out))
    midnight = 1_707_177_600
    assert (
        harness.deliver(make_event("2024-02-06T00:00:10Z", user_agent="okhttp/4")) == []
    )
    harness.deliver(make_event("2024-02-06T00:00:05Z", user_agent="Wave/1"))
    assert harness.deliver_twice("matches", make_event("2024-02-05T23:55:11Z")) == [
        ("home", "okhttp/4", midnight + 10, "Wave/1", midnight + 5, 2)
    ]


def test_pairs_span_batches(spark, out):
    harness = StreamHarness(AgentPairStream(spark, out))
    event_a = make_event(user_agent="a")
    event_b = make_event(user_agent="b")
    assert harness.deliver(event_a, event_a, event_b) == [("a", "b", 2), ("b", "a", 2)]
    assert harness.deliver_twice("pairs", event_a, event_b) == [
        ("a", "b", 6),
        ("b", "a", 6),
    ]


def test_pairs_ignore_nulls_and_empty_batches(spark, out):
    harness = StreamHarness(AgentPairStream(spark, out))
    null_ip_events = [make_event(encoded_ip=None, user_agent=agent) for agent in "ab"]
    assert harness.deliver(*null_ip_events) == []
    assert harness.deliver(make_event(user_agent=None), make_event(user_agent="")) == []
    assert harness.deliver() == []
    assert harness.deliver(*null_ip_events, *2 * [make_event(user_agent="a")]) == [
        ("", "a", 2),
        ("a", "", 2),
    ]


def test_requests_are_written_exactly_once(spark, datacenters, out):
    def make_request(request_id, started_at="2024-02-05T10:00:00Z"):
        return {
            "request_id": request_id,
            "ip_address": "1.2.3.4",
            "started_at": started_at,
        }

    job = RequestStream(spark, out, datacenters, "pepper", {"started_at": "timestamp"})
    harness = StreamHarness(job, "access_log")
    harness.deliver_twice(
        "events", make_request(1), make_request(1), make_request(2, "never")
    )
    output_rows = harness.deliver(
        make_request(3), make_request(1), make_request(2, "never")
    )
    assert [row[0] for row in output_rows] == [1, 3] and "1.2.3.4" not in repr(
        output_rows
    )
    assert rows(job.quarantined().select("request_id", "faults")) == [(2, "timestamp")]


def test_uploads_are_counted_exactly_once(spark, datacenters, rules, out):
    job = UploadStream(spark, out, datacenters, rules, "pepper")
    malformed = {**make_upload(2, "b"), "file_format": "xml"}
    counts = StreamHarness(job, "log_uploads").deliver_twice(
        "events", make_upload(1, "a"), malformed
    )
    assert counts == [("a", date(2024, 2, 5), 1)]
    assert job.events().count() == 1
    assert rows(job.quarantined().select("upload_id", "status")) == [(2, "malformed")]


def test_job_runs_in_the_background(spark, rules, out):
    harness = StreamHarness(RunningTotalsStream(spark, out, rules))
    harness.arrive(make_event())
    (query,) = harness.job.start(harness.stream, "1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert ("count", "", 1) in rows(harness.job.result())
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_datacenter_filter_and_player_rules_apply_to_custom_stream(
    spark, rules, datacenters, tmp_path, out
):
    (tmp_path / "in").mkdir()
    requests = [make_event(encoded_ip="10.0.0.1"), make_event(encoded_ip="1.2.3.4")]
    pq.write_table(
        create_arrow_table("request_events", requests), tmp_path / "in" / "0.parquet"
    )
    stream_df = stream_table(spark, f"{tmp_path}/in", "request_events")
    enriched_df = with_player(datacenters.drop_listed(stream_df, "encoded_ip"), rules)
    writer = enriched_df.writeStream.trigger(availableNow=True)
    writer.start(
        out, "parquet", checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert rows(spark.read.parquet(out).select("encoded_ip", "app")) == [
        ("1.2.3.4", "Tuner")
    ]
