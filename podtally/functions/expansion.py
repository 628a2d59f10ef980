"""Flat-map DataFrame rows with a Python generator, using Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_OUTPUT_BATCH_ROWS = 4_096


def expand_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    generated_ddl: str,
    generator_fn: Callable[..., Iterable[tuple]],
    *arg_cols: Column | str,
) -> DataFrame:
    """Call ``generator_fn`` with each row's ``arg_cols`` and emit one row per generated tuple.

    Output rows contain ``keep_cols`` followed by the columns defined in ``generated_ddl``.
    Output batch size is bounded regardless of how many rows one input row generates.
    """
    generated_schema = StructType.fromDDL(generated_ddl)
    schema = StructType([*df.select(*keep_cols).schema, *generated_schema])
    names = schema.names
    arrow_types = to_arrow_schema(generated_schema).types

    def generate_indexed_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for source_index, values in enumerate(batch["_arguments"]):
            for row in generator_fn(*values.as_py().values()):
                yield source_index, *row

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            generated_rows = generate_indexed_rows(batch)
            while chunk := list(islice(generated_rows, _OUTPUT_BATCH_ROWS)):
                source_indices, *values = zip(*chunk)
                passthrough = (
                    batch.select(keep_cols).take(pa.array(source_indices)).columns
                )
                yield pa.record_batch(
                    [*passthrough, *map(_to_arrow, values, arrow_types)], names=names
                )

    return df.select(*keep_cols, struct(*arg_cols).alias("_arguments")).mapInArrow(
        expand_batches, schema
    )


def _to_arrow(values: Sequence, kind: pa.DataType) -> pa.Array:
    try:
        return pa.array(values, kind)
    except UnicodeEncodeError:
        # A JSON escape can produce an unpaired surrogate, which cannot be encoded as UTF-8.
        return pa.array(
            [text and text.encode(errors="replace") for text in values], kind
        )
