"""Queries that replay a table through a streaming job and return the job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from podtally.functions.times import DAY, HOUR
from podtally.plans.inputs import ACCESS_LOG_MAPPINGS, EXAMPLE_SALT, Inputs
from podtally.schemas import LISTENER_KEY
from podtally.sources.scratch import scratch_path
from podtally.streaming.agents import AgentPairStream, LookbackStream
from podtally.streaming.counts import HourlyStream, RunningTotalsStream
from podtally.streaming.downloads import (
    ClosedDayStream,
    DownloadStream,
    FinalDownloadStream,
)
from podtally.streaming.job import StreamJob
from podtally.streaming.prepare import RequestStream, UploadStream
from podtally.streaming.replay import replay


def stream_prepare_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the access log stream to events, deduplicating requests."""
    inputs = Inputs(spark, folder)
    output = scratch_path(spark, "requests")
    job = RequestStream(
        spark, output, inputs.datacenters, EXAMPLE_SALT, ACCESS_LOG_MAPPINGS
    )
    return replay(job, inputs.table("access_log"), "request_id")


def stream_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Stream download records with windows starting at 01:00 UTC and no lateness limit."""
    inputs = Inputs(spark, folder)
    output = scratch_path(spark, "downloads")
    job = DownloadStream(
        spark, output, inputs.rules, offset=HOUR, allowed_lateness=None
    )
    return _replay_events(job, inputs.events)


def stream_final_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each finalised download record once, one day after its UTC day ends."""
    inputs = Inputs(spark, folder)
    output = scratch_path(spark, "final-downloads")
    job = FinalDownloadStream(
        spark, output, inputs.rules, offset=0, allowed_lateness=DAY
    )
    return _replay_events(job, inputs.events)


def stream_downloads_drop_late(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily download counts finalised at midnight, along with dropped late events."""
    inputs = Inputs(spark, folder)
    job = ClosedDayStream(spark, scratch_path(spark, "closed-days"), inputs.rules)
    return _replay_events(job, inputs.events)


def stream_hourly_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Update the hourly download report on each micro-batch."""
    inputs = Inputs(spark, folder)
    job = HourlyStream(spark, scratch_path(spark, "hourly"), inputs.rules)
    return _replay_events(job, inputs.events)


def stream_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published running totals: overall, by episode and by app."""
    inputs = Inputs(spark, folder)
    job = RunningTotalsStream(spark, scratch_path(spark, "totals"), inputs.rules)
    return _replay_events(job, inputs.events)


def stream_agent_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich streamed generic-player requests with the latest preceding user agent at their IP."""
    inputs = Inputs(spark, folder)
    job = LookbackStream(spark, scratch_path(spark, "lookback"))
    return _replay_events(
        job, inputs.events.select(*LISTENER_KEY, "event_time", "delivered_at")
    )


def stream_agent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Update the counts of user agent pairs sharing an IP address on each micro-batch."""
    inputs = Inputs(spark, folder)
    job = AgentPairStream(spark, scratch_path(spark, "pairs"))
    return _replay_events(job, inputs.events.select(*LISTENER_KEY, "delivered_at"))


def stream_uploads_to_episode_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily downloads per episode across all hosts as their log files arrive."""
    inputs = Inputs(spark, folder)
    output = scratch_path(spark, "uploads")
    job = UploadStream(
        spark, output, inputs.datacenters, inputs.rules, EXAMPLE_SALT, inputs.sources
    )
    return replay(job, inputs.uploads, "received_at")


def _replay_events(job: StreamJob, events: DataFrame) -> DataFrame:
    return replay(job, events, "delivered_at")
