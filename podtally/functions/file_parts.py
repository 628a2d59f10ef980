"""List and read log files on executors using PyArrow filesystems.

Spark's built-in readers skip empty files and names starting with ``_`` or ``.``, and return either
whole files or lines without line numbers. The manifest must cover every file, regardless of size.
"""

import codecs
import io
from collections.abc import Iterator
from itertools import takewhile
from typing import BinaryIO, NamedTuple

from pyarrow import fs

from podtally.functions.log_syntax import (
    LOG_FORMATS,
    ParseFailure,
    Record,
    read_json_lines,
    read_records,
)

COMPRESSIONS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}

_BUFFER_BYTES = 1 << 18


class FileSplit(NamedTuple):
    """The lines starting in byte range ``[start, end)``, or the whole file if ``end`` is None."""

    file_name: str
    start: int = 0
    end: int | None = None
    first_record: int = 1


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop-style URI to a filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.lstrip("/").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def list_entries(uri: str, recursive: bool) -> Iterator[tuple[str, int | None]]:
    """Yield ``(uri, size)`` for a file or each directory entry. Directories have size None."""
    filesystem, path = resolve_uri(uri)
    info = filesystem.get_file_info(path)
    entries = (
        [info]
        if info.is_file
        else filesystem.get_file_info(fs.FileSelector(path, False, recursive))
    )
    for entry in entries:
        if entry.is_file or (entry.type == fs.FileType.Directory and not recursive):
            yield uri + entry.path.removeprefix(path), entry.size


def count_lines(split: FileSplit) -> int:
    """Count the lines in a file split."""
    return sum(1 for _ in _iter_lines(split))


def read_split(
    file_format: str | None, split: FileSplit
) -> Iterator[Record | ParseFailure]:
    """Yield a split's records and parse failures, skipping any BOM at the start of the file."""
    if file_format not in LOG_FORMATS:
        yield from read_records(file_format, io.BytesIO())
    elif split.end is not None:
        yield from read_json_lines(_iter_lines(split), split.first_record)
    else:
        filesystem, path = resolve_uri(split.file_name)
        compression = COMPRESSIONS.get(path.rpartition(".")[2].lower())
        decompressed = filesystem.open_input_stream(path, compression)
        with io.BufferedReader(decompressed, _BUFFER_BYTES) as stream:
            try:
                _skip_byte_order_mark(stream)
                yield from read_records(file_format, stream)
            except OSError as error:
                # Storage errors must fail the task so that Spark retries it.
                if not any(
                    keyword in str(error) for keyword in ("compress", "inflate")
                ):
                    raise
                yield ParseFailure(
                    0, "bad_archive", "The compressed file is damaged or cut off."
                )


def _iter_lines(split: FileSplit) -> Iterator[bytes]:
    filesystem, path = resolve_uri(split.file_name)
    with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as stream:
        if split.start:
            stream.seek(split.start - 1)
            stream.readline()
        line_offset = stream.tell()
        bom_length = 0 if split.start else _skip_byte_order_mark(stream)
        for line in takewhile(lambda _: line_offset < split.end, stream):
            yield line
            line_offset, bom_length = line_offset + bom_length + len(line), 0


def _skip_byte_order_mark(stream: BinaryIO) -> int:
    return len(stream.read(3)) if stream.peek(3).startswith(codecs.BOM_UTF8) else 0
