"""The prepare stage: convert raw logs to validated, anonymised event files.

Events are written to ``<output>/events``, and rejected data to sibling directories.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    md5,
    octet_length,
    to_json,
    unhex,
)

from podtally.errors import InvalidInputError
from podtally.functions.addresses import resolve_salt
from podtally.functions.times import format_time, parse_time
from podtally.operators.cleaning import (
    anonymise,
    validate_requests,
    is_accepted,
    is_rejected,
    get_rejected_requests,
)
from podtally.operators.datacenters import DatacenterList
from podtally.operators.fields import select_request_fields
from podtally.operators.joins import join_skewed
from podtally.operators.uploads import (
    Mappings,
    explain_uploads,
    judge_uploads,
    list_faults,
    screen_uploads,
)
from podtally.schemas import EVENT_FIELDS
from podtally.sources.folders import claim_output_path
from podtally.sources.log_files import (
    validate_log_format,
    split_log_files,
    list_log_files,
)
from podtally.sources.record_files import EVENT_FILES
from podtally.sources.tables import limit_listing_parallelism, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedLogs:
    """The written events, validation results for rejected files, and optional side tables."""

    events: DataFrame
    refused: DataFrame
    manifest: DataFrame | None = None
    origins: DataFrame | None = None
    faults: DataFrame | None = None

    def traced_events(self) -> DataFrame:
        """Return the events with lineage columns ``upload_id`` and ``record_no`` from ``origins``."""
        distinct_events = self.events.distinct().withColumn(
            "event_digest", _event_digest()
        )
        return join_skewed(self.origins, distinct_events, ["event_digest"]).drop(
            "event_digest"
        )


@dataclass(frozen=True)
class PreparedRows:
    """The written events and rejected rows. The three counts sum to the input row count."""

    events: DataFrame
    rejected: DataFrame
    kept_rows: int
    listed_rows: int
    rejected_rows: int


def prepare_logs(
    spark: SparkSession,
    logs: str | DataFrame,
    output: str,
    datacenters: DatacenterList,
    *,
    log_format: str | None = None,
    mappings: Mappings = None,
    salt: str | None = None,
    strict: bool = False,
    by_record: bool = False,
    by_source: bool = False,
    with_manifest: bool = False,
    with_origins: bool = False,
    record_format: str = "avro",
) -> PreparedLogs:
    """Validate and anonymise log files of any size, and write their events.

    A file with an invalid record produces no events, and the reason is recorded in ``refused``.

    Args:
        logs: a file, directory or glob, or a DataFrame of uploads.
        log_format: ``csv``, ``json`` or ``json-line``. Sets the format for a path, or filters a
            DataFrame by format. Defaults to each file's own format.
        mappings: raw keys mapped to field names, for all files or as a per-source table.
        salt: used to hash IP addresses. If omitted, each file gets a one-time salt, so its
            listeners cannot be linked to those of any other file or run.
        strict: fail without writing anything if a file is rejected.
        by_record: reject only malformed files. Skip invalid records and list them in ``faults``.
        by_source: partition the events by ``source_id``.
        with_manifest: write ``manifest``, with each file's validation result and event statistics.
        with_origins: write the ``origins`` lineage table, which maps each event to its upload and
            record. It is keyed by event digest, so it stays valid when files are merged or split.
    """
    if isinstance(logs, str):
        logs = split_log_files(list_log_files(spark, logs, log_format))
    else:
        logs = logs.withColumn("file_bytes", octet_length("body").cast("long"))
        if log_format:
            logs = logs.filter(col("file_format") == validate_log_format(log_format))

    def write_side_table(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, claim_output_path(spark, output, name))

    partition_cols = ["source_id"] if by_source else []
    side_tables = {}
    with screen_uploads(
        logs, mappings, datacenters, salt, ["file_name", "file_bytes"]
    ) as validated:
        if strict:
            _raise_on_errors(validated.refused(), "A log file is refused")
        path = claim_output_path(spark, output, "events")
        reject_condition = (
            "status = 'malformed'" if by_record else "status <> 'accepted'"
        )
        rejected_files = write_side_table(
            "refused", validated.verdicts.filter(reject_condition)
        )
        events = validated.events(rejected_files)
        if by_record:
            side_tables["faults"] = write_side_table(
                "faults", list_faults(validated.records)
            )
        if with_manifest:
            side_tables["manifest"] = write_side_table(
                "manifest", _manifest(validated.verdicts, events)
            )
        if with_origins:
            lineage = events.select(
                "upload_id", "record_no", _event_digest().alias("event_digest")
            )
            side_tables["origins"] = write_side_table("origins", lineage)
        EVENT_FILES.write(events, path, record_format, folder_by=partition_cols)
        if by_source and events.isEmpty():
            EVENT_FILES.write(events, f"{path}/source_id=0", record_format)
    written_events = EVENT_FILES.read(spark, path, record_format, keep=partition_cols)
    return PreparedLogs(written_events, rejected_files, **side_tables)


def write_rejection_reasons(
    uploads: DataFrame,
    output: str,
    datacenters: DatacenterList,
    mappings: Mappings = None,
) -> DataFrame:
    """Write all validation errors for rejected uploads to ``<output>/faults/source_id=<id>``."""
    spark = uploads.sparkSession
    errors = explain_uploads(uploads, mappings, datacenters)
    path = claim_output_path(spark, output, "faults")
    writer = errors.hint("rebalance", "source_id").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy="source_id")
    with limit_listing_parallelism(spark):
        return spark.read.schema(errors.schema).parquet(path).select(errors.columns)


def validate_uploads(
    uploads: DataFrame,
    output: str,
    datacenters: DatacenterList,
    mappings: Mappings = None,
) -> DataFrame:
    """Validate uploads without preparing them, and write each result to ``<output>/verdicts``.

    An invalid file's result identifies its first invalid record and that record's failing fields.
    """
    validation_results = judge_uploads(
        uploads, mappings, datacenters, keep=["file_name"]
    )
    return write_table(
        validation_results, claim_output_path(uploads.sparkSession, output, "verdicts")
    )


def prepare_rows(
    raw_requests: DataFrame,
    output: str,
    datacenters: DatacenterList,
    *,
    mappings: Mapping[str, str] | None = None,
    salt: str | None = None,
    strict: bool = False,
    unix_times: bool = False,
    identify_by: Sequence[str] = (),
    record_format: str = "avro",
) -> PreparedRows:
    """Prepare a request table row by row, dropping datacenter IPs and quarantining invalid rows.

    Args:
        mappings: input column names mapped to field names. A missing field is an error.
        salt: used to hash IP addresses. If omitted, the run gets a one-time salt.
        strict: fail without writing anything if a row is invalid.
        unix_times: also accept timestamps in Unix epoch seconds.
        identify_by: columns used to trace a rejected row back to the raw log.
    """
    spark = raw_requests.sparkSession
    requests = select_request_fields(raw_requests, mappings, identify_by)
    salt_column = resolve_salt(spark, salt)
    invalid_requests = get_rejected_requests(
        requests, datacenters, salt_column, unix_times
    )
    if strict:
        _raise_on_errors(invalid_requests, "A request is faulty")
        invalid_requests = invalid_requests.limit(0)
    path = claim_output_path(spark, output, "events")
    # Write the events last, so that complete event files imply a complete run.
    rejected = write_table(
        invalid_requests, claim_output_path(spark, output, "rejected")
    )

    metrics = Observation()
    validated = validate_requests(requests, datacenters, unix_times).observe(
        metrics,
        count_if(is_accepted()).alias("kept_rows"),
        count_if("listed").alias("listed_rows"),
        count_if(is_rejected()).alias("rejected_rows"),
    )
    events = anonymise(validated.filter(is_accepted()), salt_column)
    EVENT_FILES.write(events, path, record_format)
    log.info("Prepared %s: %s", output, metrics.get)
    return PreparedRows(
        EVENT_FILES.read(spark, path, record_format), rejected, **metrics.get
    )


def _manifest(validation_results: DataFrame, events: DataFrame) -> DataFrame:
    event_ts = parse_time(col("event_time"))
    upload_stats = events.groupBy("upload_id").agg(
        count("*").alias("events"),
        count_distinct("encoded_ip").alias("addresses"),
        format_time(F.min(event_ts)).alias("first_time"),
        format_time(F.max(event_ts)).alias("last_time"),
    )
    return validation_results.join(upload_stats, "upload_id", "left").fillna(
        0, ["events", "addresses"]
    )


def _event_digest() -> Column:
    fields = array(*[col(name).cast("string") for name in EVENT_FIELDS])
    return unhex(md5(to_json(fields)))


def _raise_on_errors(errors: DataFrame, message: str) -> None:
    if first_error := errors.first():
        raise InvalidInputError(f"{message}: {first_error.asDict()}")
