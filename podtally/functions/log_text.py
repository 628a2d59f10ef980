"""Map the keys and values of parsed log records to event fields."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache, partial

from podtally.functions.log_syntax import ParseFailure, Record

# Canonical fields that raw log keys map to. The last two are integers; the rest are strings.
LOG_FIELDS = (
    "ip",
    "encoded_ip",
    "user_agent",
    "http_method",
    "timestamp",
    "episode_id",
    "byte_range_start",
    "byte_range_end",
)

# Common snake_case aliases for those fields, recognized without an explicit mapping.
BUILT_IN_ALIASES = {
    "ipaddress": "ip",
    "ip_address": "ip",
    "useragent": "user_agent",
    "encodedip": "encoded_ip",
    "enclosureurl": "episode_id",
    "enclosure_url": "episode_id",
    "method": "http_method",
}

_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<!^)(?=[A-Z][a-z])")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_NULL_FIELDS = (None,) * len(LOG_FIELDS)
_COUNTED_VALUES = 100_000

ParsedRecords = Iterable[Record | ParseFailure]


def to_snake_case(key: str) -> str:
    """Convert a key to snake_case (ASCII only): ``IPAddress`` becomes ``ip_address``."""
    return _CAMEL_CASE_BOUNDARY.sub("_", key).translate(_ASCII_LOWER)


def merge_aliases(mappings: Iterable[tuple[str | None, str | None]]) -> dict[str, str]:
    """Merge a host's mappings over the built-in aliases. Later mappings take precedence."""
    overrides = {
        to_snake_case(key): field for key, field in mappings if None not in (key, field)
    }
    return BUILT_IN_ALIASES | overrides


def resolve_field(key: str, aliases: Mapping[str, str]) -> str | None:
    """Return a key's canonical field after snake-casing and a single alias lookup, or None."""
    normalized_key = to_snake_case(key)
    name = aliases.get(normalized_key, normalized_key)
    return name if name in LOG_FIELDS else None


def key_rows(parsed: ParsedRecords, aliases: Mapping[str, str]) -> Iterator[tuple]:
    """Yield ``(key, snake_case key, field)`` per distinct key, or nothing if parsing fails."""
    keys = set()
    for item in parsed:
        if isinstance(item, ParseFailure):
            return
        keys.update(item.keys)
    for key in sorted(keys):
        yield key, to_snake_case(key), resolve_field(key, aliases)


def cell_rows(parsed: ParsedRecords, aliases: Mapping[str, str]) -> Iterator[tuple]:
    """Yield partial ``(key, field, value, count)`` rows; end with a null row if parsing fails."""

    def flush_counts() -> Iterator[tuple]:
        field_by_key = {
            key: resolve_field(key, aliases) for key in {key for key, _ in counts}
        }
        yield from (
            (key, field_by_key[key], value, count)
            for (key, value), count in counts.items()
        )
        counts.clear()

    counts = Counter()
    for item in parsed:
        if isinstance(item, ParseFailure):
            yield None, None, None, None
            return
        values = [None if cell is None else str(cell) for cell in item.cells]
        counts.update(zip(item.keys, values + [None] * len(item.keys)))
        if len(counts) > _COUNTED_VALUES:
            yield from flush_counts()
    yield from flush_counts()


def record_rows(parsed: ParsedRecords, aliases: Mapping[str, str]) -> Iterator[tuple]:
    """Yield one row per record or parse failure, or a placeholder row if there are none.

    Rows are ``(position, reason, message, missing-field bitmask, has extra cells, *log fields)``.
    """
    get_layout = lru_cache(1_024)(partial(_resolve_field_layout, aliases=aliases))
    is_empty = True
    for item in parsed:
        if isinstance(item, ParseFailure):
            is_empty = False
            yield *item, 0, False, *_NULL_FIELDS
        elif item.position:
            is_empty, (position, keys, cells) = False, item
            missing_mask, layout = get_layout(keys)
            if (num_missing_cells := len(keys) - len(cells)) > 0:
                cells = [*cells, *[None] * num_missing_cells]
            values = [
                _extract_field_text(field, indices, cells) for field, indices in layout
            ]
            yield position, None, None, missing_mask, num_missing_cells < 0, *values
    if is_empty:
        yield None, None, None, 0, False, *_NULL_FIELDS


def _resolve_field_layout(
    keys: Sequence[str], aliases: Mapping[str, str]
) -> tuple[int, list[tuple]]:
    """Return a bitmask of missing fields and the cell indices for each field."""
    resolved = [resolve_field(key, aliases) for key in keys]
    field_indices = [
        [i for i, name in enumerate(resolved) if name == field] for field in LOG_FIELDS
    ]
    return sum(
        1 << bit for bit, indices in enumerate(field_indices) if not indices
    ), list(zip(LOG_FIELDS, field_indices))


def _extract_field_text(field: str, indices: list[int], cells: Sequence) -> str | None:
    """Return a field's first non-empty value as a string.

    Invalid input is mapped to a value that fails downstream validation.
    """
    is_range = field.startswith("byte_range")
    if not indices:
        return "absent" if is_range else None
    value = cells[indices[0]]
    if len(indices) > 1:
        value = next((cells[i] for i in indices if cells[i] not in (None, "")), value)
    if isinstance(value, str):
        return value
    if not is_range:
        return "" if field == "ip" else None
    if isinstance(value, float) and math.isfinite(value):
        value = int(value)
    return None if value is None else str(value)
