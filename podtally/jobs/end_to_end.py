"""End-to-end prepare and count jobs, for a single raw log or for uploads from multiple hosts."""

import secrets
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, zeroifnull

from podtally.errors import PodtallyError
from podtally.jobs.count import CountResult, count_downloads
from podtally.jobs.prepare import prepare_logs, prepare_rows
from podtally.operators.datacenters import DatacenterList
from podtally.operators.downloads import as_download_records, find_downloads
from podtally.operators.joins import Lookup, join_lookup
from podtally.operators.players import RuleList
from podtally.operators.rollups import build_report_lines
from podtally.schemas import DOWNLOAD_KEY
from podtally.sources.folders import Location, claim_output_path
from podtally.sources.record_files import DOWNLOAD_FILES
from podtally.sources.report_files import read_source_reports, write_source_reports
from podtally.sources.scratch import stage_to_parquet

STAGES = ("prepare", "count", "both")


def run_stages(
    spark: SparkSession,
    rows: DataFrame | None,
    output: str,
    datacenters: DatacenterList | None,
    rules: RuleList | None,
    *,
    stage: str = "both",
    resume: bool = False,
    mappings: Mapping[str, str] | None = None,
    salt: str | None = None,
    offset: int | None = 0,
    record_format: str = "avro",
) -> CountResult | None:
    """Prepare a raw log into ``<output>/events``, count downloads from those files, or do both.

    The prepare stage requires ``rows`` and ``datacenters``; the count stage requires ``rules``.
    With ``resume``, the prepare stage is skipped if a previous run completed the event files.
    """
    if stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}; use one of {STAGES}.")
    events = Location(spark, output) / "events"
    if stage != "count" and not (resume and events.is_finished()):
        prepare_rows(
            rows,
            output,
            datacenters,
            mappings=mappings,
            salt=salt,
            record_format=record_format,
        )
    if stage == "prepare":
        return None
    if stage == "count" and not events.is_finished():
        raise PodtallyError(
            f"{events.path} holds no finished event files. Prepare them first."
        )
    formats = {"events_format": record_format, "record_format": record_format}
    return count_downloads(spark, events.path, output, rules, offset, **formats)


def report_by_source(
    uploads: DataFrame,
    sources: DataFrame,
    output: str,
    datacenters: DatacenterList,
    rules: RuleList,
    *,
    salt: str | None = None,
    record_format: str = "avro",
) -> DataFrame:
    """Count downloads per source in one job, using each source's mappings and window offset.

    For each source in ``uploads``, overwrites the ``<output>/sources/source_id=<id>`` partition
    with its download records and four reports. Other partitions are left unchanged. Rejected
    files are listed in ``<output>/refused``. Returns the written report lines.
    """
    partition_paths, records = count_by_source(
        uploads,
        sources,
        output,
        datacenters,
        rules,
        salt=salt,
        record_format=record_format,
    )
    sources_path = claim_output_path(uploads.sparkSession, output, "sources")
    report_lines = build_report_lines(
        records, zeroifnull("window_offset"), by=["source_id"]
    )
    write_source_reports(report_lines, sources_path, partition_paths)
    return read_source_reports(uploads.sparkSession, sources_path)


def count_by_source(
    uploads: DataFrame,
    sources: DataFrame,
    output: str,
    datacenters: DatacenterList,
    rules: RuleList,
    *,
    salt: str | None = None,
    record_format: str = "avro",
) -> tuple[dict[int, str], DataFrame]:
    """Count downloads as in :func:`report_by_source`, without writing reports.

    Returns the partition path for each source, and the download records.
    """
    spark = uploads.sparkSession
    # Use one salt per run so a listener hashes to the same value across all of a source's files.
    events = prepare_logs(
        spark,
        uploads,
        output,
        datacenters,
        mappings=sources,
        salt=salt or secrets.token_hex(16),
        by_source=True,
        record_format="parquet",
    ).events
    player_index = rules.for_traffic(events)
    source_cols = ["source_id", "window_offset"]
    offset = zeroifnull("window_offset")
    downloads = find_downloads(
        join_lookup(
            events, Lookup.of_table(sources.select(source_cols)), ["source_id"], "left"
        ),
        player_index,
        offset,
        key=[*source_cols, *DOWNLOAD_KEY],
    )
    records = stage_to_parquet(
        as_download_records(downloads, player_index, *source_cols), "downloads"
    )

    sources_path = claim_output_path(spark, output, "sources")
    DOWNLOAD_FILES.write(
        records,
        sources_path,
        record_format,
        folder_by=["source_id"],
        only_their_folders=True,
    )
    partition_paths = {
        source_id: f"{sources_path}/source_id={source_id}"
        for source_id in _collect_source_ids(uploads)
    }
    for source_id in partition_paths.keys() - _collect_source_ids(records):
        DOWNLOAD_FILES.write(
            records.limit(0), partition_paths[source_id], record_format
        )
    return partition_paths, records


def _collect_source_ids(rows: DataFrame) -> set[int]:
    return set(rows.agg(collect_set("source_id")).first()[0])
