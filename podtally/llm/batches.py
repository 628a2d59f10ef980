"""Helpers for running NumPy and Arrow code over a DataFrame in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from podtally.session import get_unset_defaults

# Kernels need several times the batch size as working memory, outside the JVM heap.
_BATCH_LIMIT_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)}

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[[Batches], Iterable[Sequence]]


def map_batches(df: DataFrame, kernel: Kernel, schema_ddl: str) -> DataFrame:
    """Run a kernel on each partition. It yields lists of arrays, one per ``schema_ddl`` column."""
    _set_batch_limit(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def run_kernel(batches: Batches) -> Batches:
        for arrays in kernel(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                list(map(_as_array, arrays, arrow_schema.types)), arrow_schema
            )
        # The Python worker is reused, and its next kernel may need this memory for NumPy.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_kernel, schema)


def map_groups(
    df: DataFrame,
    sort_cols: Sequence[str],
    kernel: Kernel,
    schema_ddl: str,
    batch_rows: int,
) -> DataFrame:
    """Apply :func:`map_batches` to sorted batches of complete groups, keyed by ``sort_cols[0]``.

    Each batch has about ``batch_rows`` rows, so a kernel can process thousands of small groups in
    one call. The caller must bound the group size.
    """
    group_key = sort_cols[0]

    def align_to_groups(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            for start in range(0, batch.num_rows, batch_rows):
                buffer.append(batch.slice(start, batch_rows))
                if sum(chunk.num_rows for chunk in buffer) >= batch_rows:
                    combined = pa.concat_batches(buffer)
                    keys = combined[group_key].to_numpy()
                    last_group_start = int(np.searchsorted(keys, keys[-1]))
                    buffer = [combined.slice(last_group_start)]
                    if last_group_start:
                        yield combined.slice(0, last_group_start)
        if buffer:
            yield pa.concat_batches(buffer)

    sorted_df = df.repartition(group_key).sortWithinPartitions(*sort_cols)
    return map_batches(
        sorted_df, lambda batches: kernel(align_to_groups(batches)), schema_ddl
    )


def map_each_group(
    df: DataFrame, sort_cols: Sequence[str], kernel: Kernel, schema_ddl: str
) -> DataFrame:
    """Like :func:`map_groups`, but with exactly one group per batch. Suits a few large groups."""
    group_key = sort_cols[0]

    def batch_by_group(batches: Batches) -> Batches:
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(
                [*find_run_starts(batch[group_key].to_numpy()), batch.num_rows]
            )
        )
        for _, group_chunks in groupby(
            chunks, lambda chunk: chunk[group_key][0].as_py()
        ):
            yield pa.concat_batches(list(group_chunks))

    sorted_df = df.repartition(group_key).sortWithinPartitions(*sort_cols)
    return map_batches(
        sorted_df, lambda batches: kernel(batch_by_group(batches)), schema_ddl
    )


def map_values(func: Callable, return_type: str, *cols: Column) -> Column:
    """Apply ``func`` to each row through an Arrow UDF, returning a column of ``return_type``."""
    _set_batch_limit(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return arrow_udf(apply_to_batch, spark_type)(*cols)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts``, and their start offsets plus the end offset."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def _as_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _set_batch_limit(spark: SparkSession) -> None:
    for name, value in get_unset_defaults(spark, _BATCH_LIMIT_CONF).items():
        spark.conf.set(name, value)
