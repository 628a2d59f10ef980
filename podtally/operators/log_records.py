"""Parse log files into records.

Spark's readers expect one header for all files, tolerate malformed quotes and trailing text,
and do not number records. Logs need per-file headers, strict parsing and record numbers, so this
step alone uses Python's CSV and JSON parsers. Validation and cleaning use Spark expressions.

The input has a ``file_format``, the sender's ``mappings``, and either the file's ``body`` or a
``part`` (a split of a file in a directory). Both go through the same parser.
"""

import io
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from podtally.functions.expansion import expand_rows
from podtally.functions.file_parts import FileSplit, read_split
from podtally.functions.log_syntax import read_records
from podtally.functions.log_text import (
    LOG_FIELDS,
    merge_aliases,
    cell_rows,
    key_rows,
    record_rows,
)

_KEY_COLUMNS = "raw_key string, snake_key string, event_field string"
_CELL_COLUMNS = "raw_key string, event_field string, value string, cells long"
_RECORD_COLUMNS = (
    "record_no long, syntax_fault string, problem string, missing_bits int, extra_cells boolean, "
    + ", ".join(f"{name} string" for name in LOG_FIELDS)
)


def split_records(uploads: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per record: ``keep``, 1-based ``record_no``, ``extra_cells`` and log fields.

    Fields are strings, as ``cleaning.validate_requests`` expects. ``missing_bits`` flags the
    ``LOG_FIELDS`` that no key maps to. A malformed file yields a row with the ``syntax_fault``
    and a description in ``problem``. A file with no other output yields one row of nulls.
    """
    return _expand_files(uploads, keep, _RECORD_COLUMNS, record_rows)


def list_keys(uploads: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per distinct key in each well-formed file, with the field it maps to."""
    return _expand_files(uploads, keep, _KEY_COLUMNS, key_rows)


def list_cells(uploads: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Count ``cells`` per key and value, with the mapped field. A null key indicates an error."""
    return _expand_files(uploads, keep, _CELL_COLUMNS, cell_rows)


def _expand_files(
    uploads: DataFrame,
    keep: Sequence[str],
    schema: str,
    build_rows: Callable[..., Iterator[tuple]],
) -> DataFrame:
    def parse_file(
        file_format: str, mappings: list | None, content: dict | bytes | None
    ) -> Iterator:
        entries = filter(None, mappings or ())
        aliases = merge_aliases(
            (entry["raw_key"], entry["target_field"]) for entry in entries
        )
        if isinstance(content, dict):
            return build_rows(read_split(file_format, FileSplit(**content)), aliases)
        return build_rows(
            read_records(file_format, io.BytesIO(content or b"")), aliases
        )

    content = "part" if "part" in uploads.columns else col("body").cast("binary")
    return expand_rows(
        uploads, keep, schema, parse_file, "file_format", "mappings", content
    )
