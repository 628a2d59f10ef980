"""Parse, format and window timestamps in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    concat,
    current_timezone,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

HOUR = 3_600
DAY = 86_400
MICROS = 1_000_000

# RFC 3339, also allowing a space separator, a missing UTC offset, or an offset without a colon.
_TIMESTAMP_PATTERN = (
    r"\A\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9}+)?+(?:Z|[+-]\d\d:?+\d\d)?+\z"
)
_NO_TIMEZONE_PATTERN = r"\A.{19}[.\d]*\z"


def parse_time(text: Column) -> Column:
    """Parse a log timestamp, truncating to microseconds. Return null if it is invalid.

    Timestamps without a time zone are interpreted as UTC.
    """
    # Time zone lookup dominates the cost of the cast, so strip UTC suffixes in a UTC session.
    without_utc_suffix = substring_index(substring_index(text, "+00:00", 1), "Z", 1)
    with_tz = regexp_replace(text, _NO_TIMEZONE_PATTERN, "$0Z")
    normalized = when(
        current_timezone().isin("UTC", "Etc/UTC"), without_utc_suffix
    ).otherwise(with_tz)
    return when(text.rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ltz"))


def parse_unix_time(text: Column) -> Column:
    """Parse Unix epoch seconds (up to ten digits plus an optional fraction) as a timestamp."""
    micros = floor(text.try_cast("decimal(19, 9)") * MICROS).cast("long")
    return when(text.rlike(r"\A\d{1,10}(?:\.\d{1,9})?\z"), timestamp_micros(micros))


def format_time(timestamp: Column | str) -> Column:
    """The standard form: ``2024-02-05T07:00:00+00:00``, with six fraction digits unless zero."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    datetime_str = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast(
        "string"
    )
    micros = pmod(unix_micros(timestamp), lit(MICROS))
    fraction = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    return concat(
        replace(datetime_str, lit(" "), lit("T")),
        when(micros > 0, fraction).otherwise(""),
        lit("+00:00"),
    )


def window_start(
    timestamp: Column | str, length: int = DAY, offset: int | Column | None = 0
) -> Column:
    """Return the start of the ``length``-second tumbling window containing a timestamp.

    Windows are aligned to ``offset`` seconds after UTC midnight. The offset may be
    negative, exceed the window length, or vary by row; ``None`` means 0.
    """
    epoch_seconds = unix_seconds(timestamp)
    shifted = epoch_seconds if offset is None else epoch_seconds - offset
    return timestamp_seconds(epoch_seconds - pmod(shifted, lit(length)))


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since UTC midnight."""
    return pmod(unix_seconds(timestamp), lit(DAY))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour (0-23)."""
    return (second_of_day(timestamp) / HOUR).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the timestamp of UTC midnight at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def count_distinct_windows(timestamp: Column | str, length: int) -> Column:
    """Return an aggregate counting the distinct ``length``-second windows of the day in a group.

    A bitmap with one bit per window allows map-side aggregation in constant space and lets
    several window lengths share one shuffle, unlike COUNT(DISTINCT).
    """
    if length <= 0 or DAY % length:
        raise ValueError(f"A day cannot be divided into windows of {length} seconds.")
    window_index = (second_of_day(timestamp) / length).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), window_index % 64)
    bit_counts = [
        bit_count(
            bit_or(when(window_index.between(start, start + 63), mask).otherwise(0))
        )
        for start in range(0, DAY // length, 64)
    ]
    return sum(bit_counts[1:], bit_counts[0]).cast("long")
