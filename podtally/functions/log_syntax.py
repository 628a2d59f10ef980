"""Streaming parsers for CSV, JSON array and JSON Lines logs.

Only the current record is held in memory, so files can be any size. Error messages never include
file contents, which contain raw IP addresses.
"""

import csv
import io
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import BinaryIO, NamedTuple

LOG_FORMATS = ("csv", "json", "json-line")

# Without a limit, an unclosed quote would read the rest of the file into a single field.
_MAX_FIELD_SIZE = 64 * 1024 * 1024
_READ_CHARS = 1 << 20
# Max length of a JSON keyword, escape or exponent; errors further from the buffer's end are real.
_LOOKAHEAD = 16
_WHITESPACE = re.compile(r"[ \t\n\r]*")


class Record(NamedTuple):
    """A parsed record with its 1-based position. A CSV header has position 0 and no cells."""

    position: int
    keys: tuple[str, ...]
    cells: Sequence


class ParseFailure(NamedTuple):
    """A parse error at a record's position, or at position 0 for a file-level error."""

    position: int
    reason: str
    message: str


def read_records(
    file_format: str | None, stream: BinaryIO
) -> Iterator[Record | ParseFailure]:
    """Yield records and parse failures in file order, stopping after a file-level failure."""
    if file_format == "json-line":
        yield from read_json_lines(stream)
    elif file_format not in LOG_FORMATS:
        yield ParseFailure(
            0, "unknown_format", f"The format is none of {', '.join(LOG_FORMATS)}."
        )
    else:
        text = io.TextIOWrapper(stream, "utf-8", newline="\n")
        try:
            yield from (
                _read_csv_records(text)
                if file_format == "csv"
                else _JsonArrayReader(text).records()
            )
        except UnicodeDecodeError:
            yield ParseFailure(
                0, f"bad_{file_format}", "The file is not encoded in UTF-8."
            )


def read_json_lines(
    lines: Iterable[bytes], first_position: int = 1
) -> Iterator[Record | ParseFailure]:
    """Yield a record or parse failure for each line."""
    for position, line in enumerate(lines, first_position):
        try:
            yield _as_record(position, _JSON.decode(line.decode()), "Line")
        except (ValueError, RecursionError) as error:
            column = getattr(error, "pos", 0) + 1
            yield ParseFailure(
                position,
                "bad_json",
                f"Line {position}, column {column}: {_error_message(error)}.",
            )


def _read_csv_records(text: io.TextIOBase) -> Iterator[Record | ParseFailure]:
    csv.field_size_limit(_MAX_FIELD_SIZE)
    reader = csv.reader(text, strict=True)
    header = None
    lines_read = 0
    try:
        for position, cells in enumerate(filter(None, reader)):
            header, lines_read = header or tuple(cells), reader.line_num
            yield Record(position, header, cells if position else ())
    except csv.Error as error:
        message = str(error).partition(" - ")[0]
        message = message.replace("unexpected end of data", "a quote is never closed")
        yield ParseFailure(
            0, "bad_csv", f"Lines {lines_read + 1} to {reader.line_num}: {message}."
        )


class _JsonArrayReader:
    """Incrementally decodes the elements of a JSON array using a sliding buffer."""

    def __init__(self, text: io.TextIOBase):
        self._text = text
        self._buffer = ""
        self._at = 0
        self._dropped = 0

    def records(self) -> Iterator[Record | ParseFailure]:
        try:
            if not (is_array := self._take("[")):
                self._value()
            elif not self._take("]"):
                for position in count(1):
                    yield _as_record(position, self._value(), "Element")
                    if self._take("]"):
                        break
                    if not self._take(","):
                        raise ValueError("Expecting ',' or ']'")
            if self._next_sign():
                raise ValueError("Extra data")
        except UnicodeDecodeError:
            raise
        except (ValueError, RecursionError) as error:
            char_position = self._dropped + getattr(error, "pos", self._at) + 1
            yield ParseFailure(
                0, "bad_json", f"Character {char_position}: {_error_message(error)}."
            )
        else:
            if not is_array:
                yield ParseFailure(
                    0, "not_array", "The file holds a JSON value that is no array."
                )

    def _refill(self) -> bool:
        """Discard consumed text and at least double the unread buffer, if input remains."""
        if chunk := self._text.read(max(_READ_CHARS, len(self._buffer) - self._at)):
            self._dropped += self._at
            self._buffer, self._at = self._buffer[self._at :] + chunk, 0
        return bool(chunk)

    def _next_sign(self) -> str:
        while True:
            self._at = _WHITESPACE.match(self._buffer, self._at).end()
            if self._at < len(self._buffer) or not self._refill():
                return self._buffer[self._at : self._at + 1]

    def _take(self, expected_char: str) -> bool:
        is_match = self._next_sign() == expected_char
        self._at += is_match
        return is_match

    def _value(self) -> object:
        self._next_sign()
        while True:
            try:
                value, end = _JSON.raw_decode(self._buffer, self._at)
            except json.JSONDecodeError as error:
                maybe_truncated = error.msg.startswith(
                    "Unterminated"
                ) or self._is_near_end(error.pos)
                if not (maybe_truncated and self._refill()):
                    raise
            else:
                if not (self._is_near_end(end) and self._refill()):
                    self._at = end
                    return value

    def _is_near_end(self, offset: int) -> bool:
        return offset + _LOOKAHEAD > len(self._buffer)


def _as_record(position: int, value: object, label: str) -> Record | ParseFailure:
    if isinstance(value, tuple):
        return Record(position, *(tuple(zip(*value)) or ((), ())))
    return ParseFailure(
        position, "not_object", f"{label} {position} is no JSON object."
    )


def _error_message(error: Exception) -> str:
    if isinstance(error, UnicodeDecodeError):
        return "The text is not encoded in UTF-8"
    return (
        getattr(error, "msg", str(error)).removesuffix(" at").removesuffix(" starting")
    )


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


class _Decoder(json.JSONDecoder):
    """Decodes objects as tuples of pairs to preserve duplicate keys. Rebuilt in each task."""

    def __init__(self):
        super().__init__(object_pairs_hook=tuple, parse_constant=_reject_constant)

    def __reduce__(self):
        return type(self), ()


_JSON = _Decoder()
