"""Queries that transform raw logs into events."""

from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from podtally.jobs.ingest import UploadStore
from podtally.jobs.prepare import (
    PreparedRows,
    write_rejection_reasons,
    prepare_logs,
    prepare_rows,
    validate_uploads,
)
from podtally.jobs.recover import replay_rejected
from podtally.models.field_roles import propose_mappings
from podtally.operators.cleaning import get_rejected_requests
from podtally.operators.uploads import resolve_keys
from podtally.plans.inputs import ACCESS_LOG_MAPPINGS, EXAMPLE_SALT, Inputs
from podtally.schemas import EVENT_FIELDS, RANGE_FIELDS
from podtally.sources.scratch import scratch_path
from podtally.sources.tables import write_table
from podtally.streaming.replay import build_arrival_filters


def prepare_csv_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse accepted CSV uploads into events, using each file's own header."""
    return _prepare_uploads(spark, folder, "csv", EXAMPLE_SALT, ["upload_id"])


def prepare_json_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse accepted JSON array uploads into events."""
    return _prepare_uploads(spark, folder, "json", EXAMPLE_SALT, ["upload_id"])


def prepare_json_line_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse accepted JSON Lines uploads into events."""
    return _prepare_uploads(spark, folder, "json-line", EXAMPLE_SALT, ["upload_id"])


def prepare_with_one_time_salt(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all accepted uploads with one-time salts so IPs cannot be linked across files."""
    return _prepare_uploads(spark, folder, None, None, ["upload_id", "record_no"])


def prepare_request_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the access log to anonymised events, dropping datacenter traffic and invalid rows."""
    return _prepare_access_log(
        Inputs(spark, folder), scratch_path(spark, "prepared")
    ).events


def replay_quarantined_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess rejected access log rows with Unix timestamps allowed."""
    inputs = Inputs(spark, folder)
    output = scratch_path(spark, "prepared")
    _prepare_access_log(inputs, output)
    replayed = replay_rejected(spark, output, inputs.rules)
    return replayed.select("cells.request_id", "faults", *EVENT_FIELDS, "adds_download")


def rejected_request_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return invalid access log rows with all their validation errors."""
    inputs = Inputs(spark, folder)
    rejected = get_rejected_requests(
        inputs.requests("request_id"), inputs.datacenters
    ).select(
        "request_id", "faults", col("timestamp").alias("started_at"), *RANGE_FIELDS
    )
    return write_table(rejected, scratch_path(spark, "quarantine"))


def validate_log_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each upload. The written report also lists an invalid record's failing fields."""
    inputs = Inputs(spark, folder)
    output = scratch_path(spark, "validated")
    results = validate_uploads(
        inputs.uploads, output, inputs.datacenters, inputs.sources
    )
    return results.select("upload_id", "status", "records", "listed", "first_invalid")


def explain_refused_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Write all validation errors for rejected uploads to per-source reports and return them."""
    inputs = Inputs(spark, folder)
    output = scratch_path(spark, "explained")
    return write_rejection_reasons(
        inputs.uploads, output, inputs.datacenters, inputs.sources
    )


def suggest_field_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Infer mappings from each source's log keys to event fields based on their values."""
    return propose_mappings(
        Inputs(spark, folder).uploads, scratch_path(spark, "proposed")
    )


def resolve_log_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each source's log keys to event fields."""
    inputs = Inputs(spark, folder)
    return resolve_keys(inputs.uploads, inputs.sources)


def ingest_new_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger after three ingestion runs, each given all uploads received so far."""
    inputs = Inputs(spark, folder)
    store = UploadStore(spark, scratch_path(spark, "ingested"))
    for is_received in accumulate(
        build_arrival_filters(inputs.uploads, "received_at", 3), or_
    ):
        uploads = inputs.uploads.filter(is_received)
        store.ingest(uploads, inputs.sources, inputs.datacenters, EXAMPLE_SALT)
    return store.ledger().select(
        "upload_id", "outcome", "duplicate_of", "events_loaded"
    )


def _prepare_uploads(
    spark: SparkSession,
    folder: str,
    log_format: str | None,
    salt: str | None,
    keep: list[str],
) -> DataFrame:
    inputs = Inputs(spark, folder)
    prepared = prepare_logs(
        spark,
        inputs.uploads,
        scratch_path(spark, "prepared"),
        inputs.datacenters,
        log_format=log_format,
        mappings=inputs.sources,
        salt=salt,
        with_origins=True,
    )
    return prepared.traced_events().select(*keep, *EVENT_FIELDS)


def _prepare_access_log(inputs: Inputs, output: str) -> PreparedRows:
    return prepare_rows(
        inputs.access_log,
        output,
        inputs.datacenters,
        mappings=ACCESS_LOG_MAPPINGS,
        salt=EXAMPLE_SALT,
        identify_by=["request_id"],
    )
