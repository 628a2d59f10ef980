"""Store intermediate results in the shared checkpoint folder so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from podtally.session import temporary_settings
from podtally.sources.folders import Location, WorkFolder
from podtally.sources.tables import write_table

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder set in ``spark.checkpoint.dir`` or on the SparkContext.

    Defaults to a temporary folder in the warehouse, which executors can also access. The
    temporary folder is deleted when the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        warehouse = Location(spark, spark.conf.get("spark.sql.warehouse.dir"))
        folder = WorkFolder(warehouse, "podtally-checkpoints").path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


@lru_cache(maxsize=1)
def _get_application_folder(spark: SparkSession) -> WorkFolder:
    return create_work_folder(spark, "podtally")


def create_work_folder(spark: SparkSession, prefix: str) -> WorkFolder:
    """Create a temporary folder under the checkpoint folder, scoped to a ``with`` block."""
    return WorkFolder(Location(spark, get_checkpoint_folder(spark)), prefix)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder that is cleaned up on application exit."""
    return f"{_get_application_folder(spark).path}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint_eagerly(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage. Use for narrow results and in loops."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def stage_to_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialise a DataFrame as Parquet. Use for wide results that benefit from column pruning.

    Upstream shuffle files are no longer needed after the write, so Spark deletes them immediately.
    """
    with temporary_settings(frame.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return write_table(frame, scratch_path(frame.sparkSession, prefix))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block, preserving its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
