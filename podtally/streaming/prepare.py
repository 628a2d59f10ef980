"""Streaming ingestion jobs for raw request rows and uploaded log files."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter

from podtally.functions.addresses import resolve_salt
from podtally.operators.cleaning import (
    anonymise,
    get_accepted_requests,
    get_rejected_requests,
)
from podtally.operators.datacenters import DatacenterList
from podtally.operators.fields import select_request_fields
from podtally.operators.players import RuleList
from podtally.operators.uploads import Mappings, screen_uploads
from podtally.sources.batch_log import BatchLog
from podtally.sources.scratch import cached
from podtally.sources.tables import EVENT_COLUMNS
from podtally.streaming.counts import EpisodeDayStream
from podtally.streaming.job import StreamJob

_REJECTED_COLUMNS = (
    "request_id long, faults string, timestamp string, byte_range_start string,"
    " byte_range_end string"
)
_REFUSED_COLUMNS = (
    "upload_id long, source_id long, file_name string, status string, first_invalid long,"
    " faults string, problem string"
)


class RequestStream(StreamJob):
    """Converts raw requests to events, deduplicating by ``request_id`` and quarantining bad rows.

    Duplicates can arrive arbitrarily far apart, so ids are never evicted from the state store.
    No other columns are stored there.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        datacenters: DatacenterList,
        salt: str,
        mappings: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, folder)
        self._datacenters = datacenters
        self._salt = _require_stable_salt(salt)
        self._mappings = mappings
        self._events = BatchLog(
            spark, f"{folder}/events", f"request_id long, {EVENT_COLUMNS}"
        )
        self._quarantine = BatchLog(spark, f"{folder}/quarantine", _REJECTED_COLUMNS)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        requests = select_request_fields(stream, self._mappings, keep=["request_id"])
        deduplicated = _deduplicate_within_batches(requests).dropDuplicates(
            ["request_id"]
        )
        return {"events": deduplicated.writeStream.foreachBatch(self._prepare)}

    def result(self) -> DataFrame:
        return self._events.read()

    def quarantined(self) -> DataFrame:
        """Return the rejected requests with their validation errors."""
        return self._quarantine.read()

    def _prepare(self, requests: DataFrame, batch_id: int) -> None:
        with cached(requests):
            accepted = get_accepted_requests(requests, self._datacenters)
            events = anonymise(
                accepted, resolve_salt(self.spark, self._salt), "request_id"
            )
            self._events.write(events, batch_id)
            self._quarantine.write(
                get_rejected_requests(requests, self._datacenters), batch_id
            )


class UploadStream(StreamJob):
    """Prepares incoming log files and aggregates them into downloads per episode and day.

    One query appends events from accepted files to ``<folder>/events``, and a second aggregates
    that folder. Rejected files are recorded by id in ``<folder>/quarantine``. Their contents are
    omitted because they contain raw IP addresses.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        datacenters: DatacenterList,
        rules: RuleList,
        salt: str,
        mappings: Mappings = None,
    ):
        super().__init__(spark, folder)
        self._datacenters = datacenters
        self._salt = _require_stable_salt(salt)
        self._mappings = mappings
        self._events = BatchLog(spark, f"{folder}/events", EVENT_COLUMNS)
        self._quarantine = BatchLog(spark, f"{folder}/quarantine", _REFUSED_COLUMNS)
        self._counting = EpisodeDayStream(spark, folder, rules)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events_writer = stream.writeStream.foreachBatch(self._prepare)
        return {
            "events": events_writer,
            **self._counting.writers(self._events.stream()),
        }

    def result(self) -> DataFrame:
        return self._counting.result()

    def events(self) -> DataFrame:
        """Return the prepared events."""
        return self._events.read()

    def quarantined(self) -> DataFrame:
        """Return the validation results for rejected files."""
        return self._quarantine.read()

    def _prepare(self, uploads: DataFrame, batch_id: int) -> None:
        with screen_uploads(
            uploads, self._mappings, self._datacenters, self._salt, keep=["file_name"]
        ) as screened:
            self._quarantine.write(screened.refused(), batch_id)
            self._events.write(screened.events(), batch_id)


def _deduplicate_within_batches(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id`` within each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side combine, so a heavily duplicated request would
    skew the shuffle towards one task. An aggregation would combine map-side, but would keep full
    requests, including raw IP addresses, in the state store. Only the ids are sent to Python.
    """

    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(ids), bool)
        mask[np.unique(ids, return_index=True)[1]] = True
        return pa.array(mask)

    return requests.filter(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()("request_id")
    )


def _require_stable_salt(salt: str) -> str:
    if not salt:
        raise ValueError(
            "A stream needs a salt, or listeners would differ from batch to batch."
        )
    return salt
