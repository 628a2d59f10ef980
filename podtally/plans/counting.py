"""Queries that count downloads and write download records and reports."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from podtally.functions.times import HOUR
from podtally.jobs.backfill import DownloadArchive
from podtally.jobs.combine import combine_downloads
from podtally.jobs.compact import EventStore
from podtally.jobs.count import count_downloads, write_downloads
from podtally.jobs.end_to_end import count_by_source, report_by_source, run_stages
from podtally.jobs.exchange import write_audit_sample, export_by_show, recount_export
from podtally.jobs.merge import DownloadTable
from podtally.operators import rollups
from podtally.operators.downloads import (
    get_rejected_groups,
    to_downloads,
    get_untimed_downloads,
)
from podtally.plans.inputs import ACCESS_LOG_MAPPINGS, EXAMPLE_SALT, Inputs
from podtally.sources.scratch import scratch_path
from podtally.streaming.replay import build_arrival_filters


def download_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one download record per listener, episode and UTC day."""
    inputs = Inputs(spark, folder)
    output = scratch_path(spark, "counted")
    return write_downloads(inputs.events, output, inputs.rules, offset=0).records


def count_downloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the counting job and read back its total, hourly, episode and app reports."""
    return count_downloads(
        spark,
        f"{folder}/request_events.parquet",
        scratch_path(spark, "counted"),
        Inputs(spark, folder).rules,
        offset=0,
        events_format="parquet",
    ).reports


def raw_log_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare and count the access log with windows starting at 01:00 UTC; return the reports."""
    inputs = Inputs(spark, folder)
    return run_stages(
        spark,
        inputs.access_log,
        scratch_path(spark, "counted"),
        inputs.datacenters,
        inputs.rules,
        resume=True,
        mappings=ACCESS_LOG_MAPPINGS,
        salt=EXAMPLE_SALT,
        offset=HOUR,
    ).reports


def uploads_to_source_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build the four reports for each host using its uploads, field mappings and window offset."""
    inputs = Inputs(spark, folder)
    output = scratch_path(spark, "hosts")
    return report_by_source(
        inputs.uploads,
        inputs.sources,
        output,
        inputs.datacenters,
        inputs.rules,
        salt=EXAMPLE_SALT,
    )


def combine_download_files(spark: SparkSession, folder: str) -> DataFrame:
    """Count each host's downloads by UTC day, then combine and deduplicate the records."""
    inputs = Inputs(spark, folder)
    output = scratch_path(spark, "hosts")
    sources = inputs.sources.withColumn("window_offset", lit(0))
    paths, _ = count_by_source(
        inputs.uploads,
        sources,
        output,
        inputs.datacenters,
        inputs.rules,
        salt=EXAMPLE_SALT,
    )
    return combine_downloads(spark, paths, scratch_path(spark, "combined"))


def download_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total download count."""
    return rollups.count_total(_load_download_records(spark, folder))


def downloads_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Count all-time downloads by app."""
    return rollups.count_by(_load_download_records(spark, folder), "app")


def downloads_by_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Count all-time downloads by episode."""
    return rollups.count_by(_load_download_records(spark, folder), "episode_id")


def downloads_by_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Count all-time downloads separately by IP address, user agent and download ID."""
    return rollups.count_by_attributes(
        _load_download_records(spark, folder), ["encoded_ip", "user_agent", "id"]
    )


def hourly_downloads_with_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Count downloads by window and hour, with windows starting at 00:30 UTC."""
    inputs, offset = Inputs(spark, folder), HOUR // 2
    return rollups.count_by_hour(
        to_downloads(inputs.events, inputs.rules, offset), offset
    )


def rejected_download_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return request groups that do not qualify as downloads, with rejection reasons."""
    inputs = Inputs(spark, folder)
    return get_rejected_groups(inputs.events, inputs.rules)


def merge_delivered_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge events into the download table in three batches and return the result."""
    inputs = Inputs(spark, folder)
    table = DownloadTable(spark, scratch_path(spark, "merged"))
    for batch_id, in_batch in enumerate(
        build_arrival_filters(inputs.events, "delivered_at", 3)
    ):
        table.merge_events(inputs.events.filter(in_batch), batch_id, inputs.rules)
    return table.downloads().drop("window_start")


def backfill_rule_update(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill from 2024-03-01 with the next rule list and count downloads by day and app."""
    inputs = Inputs(spark, folder)
    archive = DownloadArchive(spark, scratch_path(spark, "archive"))
    archive.recount(inputs.events, inputs.rules, "current")
    archive.recount(
        inputs.events, inputs.next_rules, "next", effective=datetime.date(2024, 3, 1)
    )
    by_day_and_app = archive.read().groupBy("download_day", "app", "rule_list")
    return by_day_and_app.agg(count("*").alias("downloads"))


def compact_event_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compact events into a store partitioned by event day, deduplicating redeliveries."""
    store = EventStore(spark, scratch_path(spark, "store"))
    store.rewrite(Inputs(spark, folder).events)
    return store.read()


def export_show_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export each show's events to Avro files for its podcaster and read them back."""
    inputs = Inputs(spark, folder)
    return export_by_show(
        inputs.events, inputs.catalog, scratch_path(spark, "export")
    ).events


def recount_exported_shows(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each show's report rows from its export and reconcile them with the host's."""
    inputs = Inputs(spark, folder)
    output = scratch_path(spark, "export")
    export_by_show(inputs.events, inputs.catalog, output)
    return recount_export(
        output, inputs.events, inputs.catalog, output, inputs.rules
    ).lines


def audit_sample_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Extrapolate daily downloads from a 1-in-16 audit sample."""
    inputs = Inputs(spark, folder)
    return write_audit_sample(inputs.events, scratch_path(spark, "audit"), inputs.rules)


def _load_download_records(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return get_untimed_downloads(inputs.events, inputs.rules)
