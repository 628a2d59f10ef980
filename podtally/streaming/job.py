"""Base class for streaming jobs, with a common folder layout and two trigger modes."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from podtally.errors import PodtallyError
from podtally.session import temporary_settings, get_unset_defaults
from podtally.sources.folders import Location

_STREAMING = "org.apache.spark.sql.execution.streaming"

# State has one entry per download or request, so keep it on disk and checkpoint it incrementally.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On the local file system, the default checkpoint manager runs several shell commands per file.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


class StreamJob(ABC):
    """Runs one or more streaming queries that write output and checkpoints under ``folder``.

    A job restarted on the same folder resumes from its checkpoints. Every sink is idempotent per
    micro-batch, so no data is lost or duplicated, regardless of where the job stopped. Sinks
    deduplicate by batch ID, so a job fails to start without its original checkpoints.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by query name, in dependency order."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def end_feed(self) -> None:
        """Signal the end of input, so jobs that buffer results can flush them."""

    def start(
        self, stream: DataFrame, interval: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Start the queries in the background, triggering one micro-batch per interval."""
        return [
            self._start(name, writer.trigger(processingTime=interval))
            for name, writer in self.writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data and then stop. Suitable for scheduled runs."""
        for name, writer in self.writers(stream).items():
            self._start(name, writer.trigger(availableNow=True)).awaitTermination()

    def checkpoint(self, query_name: str) -> Location:
        """Return the checkpoint location that holds a query's progress and state."""
        return Location(self.spark, f"{self.folder}/checkpoints/{query_name}")

    def _start(self, query_name: str, writer: DataStreamWriter) -> StreamingQuery:
        query_id_file = Location(self.spark, self.folder) / f"{query_name}.id"
        metadata_file = self.checkpoint(query_name) / "metadata"
        query_id = (
            json.loads(metadata_file.read_text())["id"]
            if metadata_file.exists()
            else None
        )
        if query_id_file.exists() and query_id_file.read_text() != query_id:
            raise PodtallyError(
                f"The checkpoints that {self.folder} was written with are gone."
            )
        sc = self.spark.sparkContext
        settings = get_unset_defaults(self.spark, _STATE_SETTINGS)
        if sc.master.startswith("local"):
            # Each shuffle partition commits its own state store, so use one per core in local mode.
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
            settings |= get_unset_defaults(self.spark, _LOCAL_SETTINGS)
        # A query copies the session config at startup, so the settings can be restored afterwards.
        with temporary_settings(self.spark, settings):
            query = writer.start(checkpointLocation=self.checkpoint(query_name).path)
        if not query_id_file.exists():
            query_id_file.replace_text(query.id)
        return query
