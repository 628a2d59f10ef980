"""Exactly-once ingestion of uploaded log files into an event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    nullif,
    sha2,
    struct,
    timestamp_micros,
    unix_micros,
)

from podtally.operators.datacenters import DatacenterList
from podtally.operators.joins import Lookup, join_lookup, join_skewed
from podtally.operators.uploads import Mappings, screen_uploads
from podtally.sources.batch_log import BatchLog
from podtally.sources.scratch import checkpoint_eagerly
from podtally.sources.tables import EVENT_COLUMNS

_LEDGER_SCHEMA = (
    "upload_id long, source_id long, fingerprint string, outcome string, duplicate_of long,"
    " events_loaded long, status string, first_invalid long, faults string"
)
_FILE_DEDUP_KEYS = ["source_id", "fingerprint"]


class UploadStore:
    """An event table with a ledger that records the outcome of every upload.

    Each run writes its events and then its ledger entries, both under the next batch id. The
    ledger write commits the batch. If a run fails between the two writes, the next run reuses
    the batch id and overwrites the orphaned events.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = BatchLog(spark, f"{folder}/ledger", _LEDGER_SCHEMA)
        self._events = BatchLog(
            spark,
            f"{folder}/events",
            f"upload_id long, source_id long, record_no long, {EVENT_COLUMNS}",
        )

    def ledger(self) -> DataFrame:
        """Return one row per upload, with ``outcome`` ``loaded``, ``refused`` or ``duplicate``."""
        return self._ledger.read()

    def events(self) -> DataFrame:
        """Return the events of all loaded uploads."""
        return self._events.read(before=self._ledger.next_batch())

    def ingest(
        self,
        uploads: DataFrame,
        mappings: Mappings,
        datacenters: DatacenterList,
        salt: str | None,
    ) -> None:
        """Load the uploads that are not yet in the ledger.

        Files are deduplicated by source, format and content. File bodies are read only for the
        ``received_at`` range that contains new uploads, and duplicates are not parsed.
        """
        # Join only ids and timestamps against the ledger, and deduplicate on fingerprints alone.
        incoming_ids = uploads.select("upload_id", "received_at")
        new_ids = checkpoint_eagerly(
            incoming_ids.join(self.ledger(), "upload_id", "left_anti")
        )
        micros = unix_micros("received_at")
        new_count, min_micros, max_micros = new_ids.agg(
            count("*"), F.min(micros), F.max(micros)
        ).first()
        if not new_count:
            return
        in_range = col("received_at").between(
            *(timestamp_micros(lit(x)) for x in (min_micros, max_micros))
        )
        candidates = uploads.filter(in_range | isnull("received_at"))
        fingerprint = concat_ws(":", sha2("body", 256), "file_format").alias(
            "fingerprint"
        )
        fingerprints = candidates.select(
            "upload_id", "source_id", "received_at", fingerprint
        )
        new_uploads = self._with_originals(
            checkpoint_eagerly(fingerprints.join(new_ids, "upload_id", "left_semi"))
        )

        original_ids = Lookup.of_result(
            new_uploads.filter("duplicate_of IS NULL").select("upload_id")
        )
        deduplicated = join_lookup(candidates, original_ids, ["upload_id"], "left_semi")
        batch_id = self._ledger.next_batch()
        with screen_uploads(deduplicated, mappings, datacenters, salt) as validated:
            validation_results = checkpoint_eagerly(
                validated.verdicts.drop("source_id")
            )
            self._events.write(
                validated.events(validation_results.filter("status <> 'accepted'")),
                batch_id,
            )
        outcome = expr(
            "CASE WHEN duplicate_of IS NOT NULL THEN 'duplicate'"
            " WHEN status = 'accepted' THEN 'loaded' ELSE 'refused' END"
        )
        ledger_entries = (
            new_uploads.join(validation_results, "upload_id", "left")
            .withColumn("outcome", outcome)
            .withColumn(
                "events_loaded", expr("if(outcome = 'loaded', records - listed, 0)")
            )
        )
        self._ledger.write(ledger_entries, batch_id)

    def _with_originals(self, new_uploads: DataFrame) -> DataFrame:
        # Originals from previous runs take precedence: their received_at is null and sorts first.
        existing = (
            self.ledger()
            .filter("duplicate_of IS NULL")
            .select(*_FILE_DEDUP_KEYS, "upload_id")
        )
        originals = (
            new_uploads.unionByName(existing, allowMissingColumns=True)
            .groupBy(_FILE_DEDUP_KEYS)
            .agg(
                F.min(struct("received_at", "upload_id"))["upload_id"].alias("original")
            )
        )
        duplicate_of = nullif("original", "upload_id")
        return join_skewed(new_uploads, originals, _FILE_DEDUP_KEYS).withColumn(
            "duplicate_of", duplicate_of
        )
