"""Merge download files from multiple hosts and deduplicate downloads across them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, size, struct

from podtally.functions.times import window_start
from podtally.operators.downloads import filter_valid_timestamps
from podtally.operators.rollups import build_report_lines
from podtally.schemas import DOWNLOAD_FIELDS, DOWNLOAD_KEY, DOWNLOAD_SCHEMA
from podtally.sources.folders import claim_output_path
from podtally.sources.record_files import DOWNLOAD_FILES
from podtally.sources.report_files import write_reports
from podtally.sources.scratch import stage_to_parquet


def combine_downloads(
    spark: SparkSession,
    source_paths: Mapping[int, str],
    output: str,
    offset: int | None = 0,
    record_format: str = "avro",
) -> DataFrame:
    """Merge the download files at each source's path or glob without reading any events.

    Keeps the earliest record per listener, episode and window, breaking ties by the lowest
    ``source_id``. Writes ``downloads/`` and the four reports to ``output``, overwriting any
    previous run. Returns the records with their ``source_id`` and the number of distinct
    ``sources`` that reported each download.
    """
    empty_df = spark.read.schema(f"{DOWNLOAD_SCHEMA.toDDL()}, source_id long").parquet()
    source_dfs = (
        DOWNLOAD_FILES.read(spark, path, record_format).withColumn(
            "source_id", lit(source_id)
        )
        for source_id, path in source_paths.items()
    )
    earliest = F.min(struct("event_ts", "source_id", "id", "event_time", "app"))
    combined_df = stage_to_parquet(
        filter_valid_timestamps(reduce(DataFrame.union, source_dfs, empty_df))
        .groupBy(*DOWNLOAD_KEY, window_start("event_ts", offset=offset))
        .agg(
            earliest.alias("earliest"), size(collect_set("source_id")).alias("sources")
        )
        .select(*DOWNLOAD_KEY, "earliest.*", col("sources").cast("long"))
        .select(*DOWNLOAD_FIELDS, "source_id", "sources"),
        "combined",
    )
    DOWNLOAD_FILES.write(
        combined_df, claim_output_path(spark, output, "downloads"), record_format
    )
    write_reports(build_report_lines(combined_df, offset), output)
    return combined_df
