"""Reprocess the rejected rows of a prepared log with Unix timestamps allowed."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from podtally.functions.requests import is_audio_fetch
from podtally.functions.times import format_time, utc_day
from podtally.operators.cleaning import validate_requests, decode_fault_bits
from podtally.operators.downloads import daily_downloads
from podtally.operators.joins import Lookup, join_lookup, join_skewed
from podtally.operators.players import RuleList
from podtally.schemas import DOWNLOAD_KEY, EVENT_FIELDS
from podtally.sources.folders import Location, claim_output_path
from podtally.sources.record_files import EVENT_FILES
from podtally.sources.scratch import stage_to_parquet
from podtally.sources.tables import write_table


def replay_rejected(
    spark: SparkSession, output: str, rules: RuleList, record_format: str = "avro"
) -> DataFrame:
    """Revalidate ``<output>/rejected`` with Unix timestamps; move valid rows to ``<output>/events``.

    Returns each row's quarantined ``cells`` and remaining ``faults``. A recovered row also has its
    seven event fields, with ``adds_download`` set if it is a download not in the existing events.

    Results are first written to a write-ahead journal in the events directory, then applied in
    idempotent steps. If a pending journal exists, the run completes it instead of starting anew.
    """
    events_dir = Location(spark, claim_output_path(spark, output, "events"))
    rejected_path = claim_output_path(spark, output, "rejected")
    journal = events_dir / "_replay"
    results_dir = journal / "rows"
    staging_dir = journal / "events"
    pending_marker = journal / "pending"
    if not pending_marker.exists():
        existing_events = EVENT_FILES.read(spark, events_dir.path, record_format)
        results = write_table(
            _judge(spark.read.parquet(rejected_path), existing_events, rules),
            results_dir.path,
        )
        EVENT_FILES.write(
            results.filter("faults = ''"), staging_dir.path, record_format
        )
        pending_marker.write_empty_file()

    for suffix in staging_dir.values("part-"):
        (staging_dir / f"part-{suffix}").publish_as(
            events_dir / f"recovered-{uuid.uuid4().hex}-{suffix}"
        )
    results = spark.read.parquet(results_dir.path)
    write_table(
        results.filter("faults <> ''").select("faults", "cells.*"), rejected_path
    )
    pending_marker.publish_as(journal / "applied")
    return results


def _judge(
    rejected: DataFrame, existing_events: DataFrame, rules: RuleList
) -> DataFrame:
    quarantined = rejected.drop("faults")
    # Datacenter IPs are never quarantined, and all other IPs are already hashed.
    requests = quarantined.withColumns(
        {"cells": struct("*"), "ip": lit(None).cast("string")}
    )
    is_valid = col("fault_bits") == 0
    validated = stage_to_parquet(
        validate_requests(requests, None, unix_times=True)
        .withColumn("event_time", format_time("event_ts"))
        .select(
            "cells",
            decode_fault_bits(col("fault_bits")).alias("faults"),
            *[when(is_valid, col(name)).alias(name) for name in EVENT_FIELDS],
            utc_day("event_ts").alias("download_day"),
        ),
        "replayed",
    )
    recovered_keys = Lookup.of_result(
        validated.filter("faults = ''").select(*DOWNLOAD_KEY).distinct()
    )
    known_downloads = daily_downloads(
        join_lookup(existing_events, recovered_keys, DOWNLOAD_KEY, "left_semi"),
        rules.for_traffic(recovered_keys.rows),
    )
    flagged = join_skewed(
        validated,
        known_downloads.withColumn("known", lit(True)),
        known_downloads.columns,
        "left",
    )
    adds_download = expr("faults = '' AND NOT bot AND known IS NULL") & is_audio_fetch()
    return rules.attach(flagged, "bot").select(
        "cells", "faults", *EVENT_FIELDS, adds_download.alias("adds_download")
    )
