"""File discovery and input split planning for raw logs."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from podtally.errors import PodtallyError
from podtally.functions.expansion import expand_rows
from podtally.functions.file_parts import (
    COMPRESSIONS,
    FileSplit,
    count_lines,
    list_entries,
)
from podtally.functions.log_syntax import LOG_FORMATS
from podtally.sources.folders import Location
from podtally.sources.scratch import checkpoint_eagerly

PART_BYTES = 64 * 1024 * 1024

_COMPRESSION_SUFFIX_PATTERN = rf"\.(?:{'|'.join(COMPRESSIONS)})"
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_HEAD_BYTES = 64 * 1024


def list_log_files(
    spark: SparkSession, path: str, log_format: str | None = None
) -> DataFrame:
    """Recursively list all files for a file path, directory or glob, regardless of name or size.

    Each row has ``file_name``, ``file_bytes`` and ``file_format``. Without ``log_format``, the
    format is inferred from the case-insensitive extension, with ``.jsonl`` and ``.ndjson`` mapped
    to ``json-line``. ``upload_id`` is a hash of the file name. ``source_id`` is the name of the
    top-level subdirectory if numeric, and 0 otherwise. Directories are listed once, on executors.
    """
    roots = Location(spark, path).matches()
    if not roots:
        raise PodtallyError(f"There is nothing at {path}.")
    entries = spark.createDataFrame(pa.table({"root": roots}))
    entries = entries.selectExpr(
        "root", "root AS file_name", "bigint(NULL) AS file_bytes"
    )
    for recursive in (False, True):
        entries = expand_rows(
            entries.repartition(spark.sparkContext.defaultParallelism, "file_name"),
            ["root"],
            "file_name string, file_bytes long",
            lambda uri, size, recurse: (
                list_entries(uri, recurse) if size is None else [(uri, size)]
            ),
            "file_name",
            "file_bytes",
            lit(recursive),
        )
    subdir = regexp_extract(substr("file_name", length("root") + 1), r"^/(-?\d+)/", 1)
    return checkpoint_eagerly(
        entries.select(
            xxhash64("file_name").alias("upload_id"),
            zeroifnull(subdir.try_cast("long")).alias("source_id"),
            "file_name",
            "file_bytes",
            (
                lit(validate_log_format(log_format)) if log_format else _infer_format()
            ).alias("file_format"),
        )
    )


def split_log_files(files: DataFrame, split_bytes: int = PART_BYTES) -> DataFrame:
    """Return one upload row per input split (``part``), repartitioned based on total input size.

    Uncompressed JSON Lines files are split every ``split_bytes``, and a line-counting pass finds
    each split's first record number. Other formats are not splittable.
    """
    is_uncompressed = ~lower("file_name").rlike(f"{_COMPRESSION_SUFFIX_PATTERN}$")
    should_split = (
        (col("file_format") == "json-line")
        & is_uncompressed
        & (col("file_bytes") > split_bytes)
    )
    cost_bytes, has_splits = files.agg(
        F.sum(col("file_bytes") + _HEAD_BYTES), F.max(should_split)
    ).first()
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        (cost_bytes or 0) // PART_BYTES,
    )

    splits = files.filter(~should_split).withColumns(
        {"start": lit(0), "end": lit(None).cast("long"), "first_record": lit(1)}
    )
    if has_splits:
        offsets = sequence(lit(0), col("file_bytes") - 1, lit(split_bytes))
        line_counts = expand_rows(
            files.filter(should_split)
            .withColumn("start", explode(offsets))
            .repartition(num_partitions),
            [*files.columns, "start"],
            "lines long",
            lambda name, start: [
                (count_lines(FileSplit(name, start, start + split_bytes)),)
            ],
            "file_name",
            "start",
        )
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("start")
        )
        numbered_splits = line_counts.withColumns(
            {
                "end": col("start") + split_bytes,
                "first_record": cumulative_lines - col("lines") + 1,
            }
        )
        splits = splits.unionByName(numbered_splits.drop("lines"))
    split_struct = struct(*FileSplit._fields).alias("part")
    return splits.select(*files.columns, split_struct).repartition(num_partitions)


def validate_log_format(log_format: str) -> str:
    if log_format not in LOG_FORMATS:
        raise ValueError(
            f"Unknown log format {log_format!r}; use one of {LOG_FORMATS}."
        )
    return log_format


def _infer_format() -> Column:
    extension = regexp_extract(
        lower("file_name"), rf"\.(\w+?)(?:{_COMPRESSION_SUFFIX_PATTERN})?$", 1
    )
    return when(extension.isin("jsonl", "ndjson"), "json-line").otherwise(extension)
