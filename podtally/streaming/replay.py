"""Replay a stored table in arrival order to backfill a streaming job with historical data."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from podtally.session import temporary_settings
from podtally.sources.folders import Location
from podtally.sources.scratch import create_work_folder
from podtally.streaming.job import StreamJob

# Sorted input yields only a few files per batch. Small row groups let reads split across tasks.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


def build_arrival_filters(
    df: DataFrame, arrival_col: str, batches: int
) -> list[Column]:
    """Build filters that split rows into consecutive batches of similar size.

    ``arrival_col`` must be a timestamp or numeric column. The filters compare it directly with
    literals to allow predicate pushdown.
    """
    is_timestamp = isinstance(df.schema[arrival_col].dataType, TimestampType)
    column = col(arrival_col)
    fractions = [i / batches for i in range(1, batches)]
    quantiles = percentile_approx(
        unix_micros(column) if is_timestamp else column, fractions, 100
    )
    bounds = (df.agg(quantiles).first()[0] if fractions else None) or ()
    above_bounds = [
        column > (timestamp_micros(lit(x)) if is_timestamp else x) for x in bounds
    ]
    if not above_bounds:
        return [lit(True)]
    inner_filters = [
        above_low & ~above_high for above_low, above_high in pairwise(above_bounds)
    ]
    return [column.isNull() | ~above_bounds[0], *inner_filters, above_bounds[-1]]


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival_col: str,
    batches: int = 3,
    end_feed: bool = True,
) -> DataFrame:
    """Replay all rows, unchanged, through a streaming job via a file source and return its result.

    The job stops after each batch and restarts from its checkpoints for the next. The checkpoints
    remain in the job's folder, so it can resume on a live feed. In that case pass
    ``end_feed=False`` to keep the last windows open.
    """
    spark = df.sparkSession
    with create_work_folder(spark, "replay") as work_dir:
        staging_dir = work_dir / "waiting"
        input_dir = work_dir / "inbox"
        batch_ids = _write_batches(df, arrival_col, batches, staging_dir)
        input_dir.make_folder()
        stream = spark.readStream.schema(df.schema).parquet(
            input_dir.path, recursiveFileLookup=True
        )
        for batch_id in batch_ids:
            (staging_dir / f"batch={batch_id}").publish_as(input_dir / batch_id)
            if end_feed and batch_id == batch_ids[-1]:
                job.end_feed()
            job.catch_up(stream)
    return job.result()


def _write_batches(
    df: DataFrame, arrival_col: str, batches: int, folder: Location
) -> list[str]:
    filters = build_arrival_filters(df, arrival_col, batches)
    batch_id = coalesce(*[when(condition, i) for i, condition in enumerate(filters)])
    writer = df.withColumn("batch", batch_id).write.option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    # One concurrent writer per batch avoids sorting each task's rows by the partition column.
    writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": str(batches + 1)}
    with temporary_settings(df.sparkSession, writer_settings):
        writer.parquet(folder.path, partitionBy="batch")
    return sorted(folder.values("batch="), key=int)
