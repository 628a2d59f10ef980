"""Event exports for independent recounts: per-show files for podcasters, samples for auditors."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit, pmod, spark_partition_id

from podtally.functions.requests import download_id
from podtally.functions.times import utc_day
from podtally.operators.catalog import with_catalog
from podtally.operators.downloads import (
    as_download_records,
    find_downloads,
    filter_valid_timestamps,
    group_requests,
    to_downloads,
)
from podtally.operators.joins import Lookup, join_lookup
from podtally.operators.players import PartialIndex, RuleList
from podtally.operators.rollups import build_report_lines
from podtally.schemas import DOWNLOAD_KEY, EVENT_FIELDS
from podtally.sources.folders import Location, claim_output_path
from podtally.sources.record_files import EVENT_FILES
from podtally.sources.scratch import checkpoint_eagerly, stage_to_parquet
from podtally.sources.tables import EVENT_COLUMNS, pack_small_files, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ShowExport:
    """An export's output path and the number of events that matched no show."""

    spark: SparkSession
    output: str
    uncatalogued_events: int

    @cached_property
    def events(self) -> DataFrame:
        """The exported events with their ``show_id``. The first access lists all partitions."""
        return read_export(self.spark, self.output)


@dataclass(frozen=True)
class RecountResult:
    """Report lines with both the recount and the host's count, and the shows with mismatches."""

    lines: DataFrame
    differing_shows: DataFrame


def export_by_show(
    events: DataFrame, catalog: DataFrame, output: str, file_events: int = 100_000
) -> ShowExport:
    """Write each show's events, unchanged, as Avro files in ``<output>/shows/show_id=<id>``.

    Creating a file costs as much as writing thousands of events, so each show gets a single file.
    Only shows with more than ``file_events`` events are split across multiple files and tasks.
    """
    episode_counts = with_catalog(
        events.groupBy("episode_id").count(), catalog, "show_id", how="left"
    )
    show_counts = checkpoint_eagerly(
        episode_counts.groupBy("show_id").agg(F.sum("count").alias("events"))
    )
    if (
        uncatalogued_count := show_counts.filter("show_id IS NULL")
        .agg(F.sum("events"))
        .first()[0]
        or 0
    ):
        log.warning(
            "%d events belong to no show and are not exported.", uncatalogued_count
        )

    file_counts = show_counts.select(
        "show_id", ceil(col("events") / file_events).alias("files")
    )
    large_shows = Lookup.of_table(file_counts.filter("files > 1"))
    # Salt with the partition id to spread exact duplicates. Unlike rand(), it is stable on retry.
    salted = events.select(
        *EVENT_FIELDS, F.hash(spark_partition_id(), *EVENT_FIELDS).alias("lot")
    )
    catalogued = with_catalog(salted, catalog.filter("show_id IS NOT NULL"), "show_id")
    bucketed = join_lookup(catalogued, large_shows, ["show_id"], "left").select(
        "show_id", pmod("lot", "files").alias("file"), *EVENT_FIELDS
    )
    shows_path = claim_output_path(events.sparkSession, output, "shows")
    EVENT_FILES.write(
        bucketed.repartition("show_id", "file"),
        shows_path,
        folder_by=["show_id"],
        checksum_files=False,
    )
    return ShowExport(events.sparkSession, output, uncatalogued_count)


def read_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Read the events written by :func:`export_by_show`, with the ``show_id`` partition column."""
    shows_path = f"{export_path}/shows"
    if not Location(spark, shows_path).has_files():
        return spark.read.schema(f"show_id long, {EVENT_COLUMNS}").parquet()
    events = EVENT_FILES.read(
        spark, f"{shows_path}/show_id=*", keep=["show_id"], basePath=shows_path
    )
    return events.select(col("show_id").cast("long"), *EVENT_FIELDS)


def recount_export(
    export_path: str,
    events: DataFrame,
    catalog: DataFrame,
    output: str,
    rules: RuleList,
    offset: int | None = 0,
) -> RecountResult:
    """Recount all shows from the exported files alone and reconcile with the host's counts.

    Writes ``<output>/recount`` and ``<output>/differing_shows``. A report line missing from one
    side counts as 0 there, so a show whose files are missing differs by its full download count.
    """
    spark = events.sparkSession
    # Reuse the index to avoid matching user agents twice. This does not affect the recount.
    host_index = rules.for_traffic(events)
    export_index = PartialIndex(host_index)
    # Every show has its own file, so count in a single scan to open each file only once.
    with pack_small_files(spark):
        exported = read_export(spark, export_path)
        downloads = find_downloads(
            exported, export_index, offset, key=["show_id", *DOWNLOAD_KEY]
        )
        records = as_download_records(downloads, export_index, "show_id")
        recounted_lines = stage_to_parquet(
            build_report_lines(records, offset, by=["show_id"]), "recounted-lines"
        )
    host_records = with_catalog(
        to_downloads(events, host_index, offset), catalog, "show_id"
    )
    host_lines = build_report_lines(host_records, offset, by=["show_id"])
    comparison = (
        recounted_lines.withColumn("host", lit(False))
        .unionByName(host_lines.withColumn("host", lit(True)))
        .groupBy("show_id", "report", "label")
        .agg(
            expr("sum(if(host, 0, downloads)) AS recounted"),
            expr("sum(if(host, downloads, 0)) AS host_downloads"),
        )
        .withColumn("difference", col("recounted") - col("host_downloads"))
    )
    comparison = write_table(comparison, claim_output_path(spark, output, "recount"))
    show_summary = comparison.groupBy("show_id").agg(
        expr("count_if(difference <> 0) AS differing_lines"),
        *[
            expr(f"sum(if(report = 'count', {x}, 0)) AS {x}")
            for x in ("recounted", "difference")
        ],
    )
    path = claim_output_path(spark, output, "differing_shows")
    return RecountResult(
        comparison, write_table(show_summary.filter("differing_lines > 0"), path)
    )


def write_audit_sample(
    events: DataFrame, output: str, rules: RuleList, digits: int = 1
) -> DataFrame:
    """Write a deterministic sample of whole downloads to ``<output>/sample`` and recount it by day.

    An event is sampled if its download id starts with ``digits`` zeros, a rate of one in
    ``16 ** digits``. All events of a download share that id, so the scaled estimate is unbiased.
    """
    path = claim_output_path(events.sparkSession, output, "sample")
    EVENT_FILES.write(events.filter(download_id().startswith("0" * digits)), path)
    sample = EVENT_FILES.read(events.sparkSession, path)
    flagged_events = filter_valid_timestamps(
        rules.for_traffic(sample).attach(sample, "bot")
    )
    return (
        group_requests(flagged_events, key=[*DOWNLOAD_KEY, "bot"], requests=count("*"))
        .groupBy(utc_day("window_start").alias("event_day"))
        .agg(
            F.sum("requests").alias("sampled_events"),
            expr("count_if(has_audio AND NOT bot)").alias("sampled_downloads"),
        )
        .withColumn("downloads_estimate", col("sampled_downloads") * 16**digits)
    )
