"""Unions of integer intervals, such as address ranges and byte ranges.

Each row is an interval with inclusive bounds ``first`` and ``last``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    sequence,
    shiftleft,
    shiftright,
    when,
)


def split_into_blocks(intervals: DataFrame, block_bits: int) -> DataFrame:
    """Split intervals at multiples of ``2 ** block_bits`` and add each segment's ``block`` index.

    Segments in different blocks cannot overlap, so the block can serve as a join or window key.
    """
    blocks = sequence(shiftright("first", block_bits), shiftright("last", block_bits))
    block_start = shiftleft("block", block_bits)
    return intervals.withColumn("block", explode(blocks)).withColumns(
        {
            "first": greatest("first", block_start),
            "last": least("last", block_start + (2**block_bits - 1)),
        }
    )


def remove_overlaps(intervals: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Trim or drop intervals to make them disjoint within each group, preserving coverage."""
    return (
        _with_previous_max_end(intervals, group_keys)
        .withColumn("first", greatest("first", col("_reach") + 1))
        .filter("first <= last")
        .drop("_reach")
    )


def merge_intervals(
    intervals: DataFrame, group_keys: Sequence[str], weight_column: str
) -> DataFrame:
    """Merge each group's overlapping and adjacent intervals, summing ``weight_column``."""
    span_start = when(col("first") <= col("_reach") + 1, None).otherwise(col("first"))
    return (
        _with_previous_max_end(intervals, group_keys)
        .withColumn(
            "_run",
            F.max(span_start).over(Window.partitionBy(*group_keys).orderBy("first")),
        )
        .groupBy(*group_keys, col("_run").alias("first"))
        .agg(F.max("last").alias("last"), F.sum(weight_column).alias(weight_column))
    )


def _with_previous_max_end(
    intervals: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return intervals.withColumn("_reach", F.max("last").over(preceding_window))
