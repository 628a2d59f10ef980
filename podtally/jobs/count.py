"""Second pipeline stage: aggregate event files into download records and the four reports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from podtally.operators.downloads import (
    as_download_records,
    group_requests,
    with_event_ts,
)
from podtally.operators.players import RuleList
from podtally.operators.rollups import build_report_lines
from podtally.sources.folders import claim_output_path
from podtally.sources.record_files import DOWNLOAD_FILES, EVENT_FILES
from podtally.sources.report_files import read_reports, write_reports

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Downloads:
    """The written download records and the number of events skipped for invalid timestamps."""

    records: DataFrame
    unreadable_events: int


@dataclass(frozen=True)
class CountResult:
    """The count job's downloads and its report lines, read back from the output files."""

    downloads: Downloads
    reports: DataFrame


def write_downloads(
    events_df: DataFrame,
    output: str,
    rules: RuleList,
    offset: int | None = 0,
    record_format: str = "avro",
) -> Downloads:
    """Write the download records to ``<output>/downloads``.

    Windows start ``offset`` seconds after UTC midnight.
    """
    path = claim_output_path(events_df.sparkSession, output, "downloads")
    players = rules.for_traffic(events_df)
    observation = Observation()
    # Count invalid timestamps after grouping, in the write stage, so retries cannot double-count.
    filtered_df = with_event_ts(players.attach(events_df, "bot")).filter(
        "NOT bot OR event_ts IS NULL"
    )
    grouped_df = group_requests(filtered_df, offset, requests=count("*")).observe(
        observation,
        expr("sum(if(window_start IS NULL, requests, 0))").alias("unreadable"),
    )
    downloads_df = grouped_df.filter("has_audio AND window_start IS NOT NULL")
    DOWNLOAD_FILES.write(
        as_download_records(downloads_df, players), path, record_format
    )
    invalid_count = (observation.get["unreadable"] or 0) if players.requests else 0
    if invalid_count:
        log.warning(
            "%d events have an unreadable time and were ignored.", invalid_count
        )
    return Downloads(
        DOWNLOAD_FILES.read(events_df.sparkSession, path, record_format), invalid_count
    )


def count_downloads(
    spark: SparkSession,
    events_path: str,
    output: str,
    rules: RuleList,
    offset: int | None = 0,
    *,
    events_format: str = "avro",
    record_format: str = "avro",
) -> CountResult:
    """Count downloads from the event files at a path or glob.

    Writes ``downloads/``, ``count.txt``, ``hourly.csv``, ``episodes.csv`` and ``apps.csv`` to
    ``output``, overwriting any previous run. Reports are computed from the written records,
    so the two are always consistent and events are aggregated only once.
    """
    events_df = EVENT_FILES.read(spark, events_path, events_format)
    downloads = write_downloads(events_df, output, rules, offset, record_format)
    write_reports(build_report_lines(downloads.records, offset), output)
    return CountResult(downloads, read_reports(spark, output))
