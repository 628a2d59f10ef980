"""Expressions over the event columns that classify requests and identify downloads."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, md5

# User agent substrings of system players. Many apps share them, so they do not identify an app.
GENERIC_AGENT_MARKERS = ("okhttp", "AppleCoreMedia")

# An IN list of case variants supports predicate pushdown, unlike a comparison on lower().
_GET_CASE_VARIANTS = ["".join(letters) for letters in product("Gg", "Ee", "Tt")]


def is_get() -> Column:
    """Check whether the HTTP method is GET (case-insensitive)."""
    return col("http_method").isin(_GET_CASE_VARIANTS)


def is_full_file_request() -> Column:
    """Check whether both byte range bounds are null or 0."""
    return expr("coalesce(byte_range_start, 0) = 0 AND coalesce(byte_range_end, 0) = 0")


def is_probe() -> Column:
    """Check whether the range ends at byte 1, as when a player probes for range request support."""
    return expr("byte_range_end <=> 1")


def is_audio_fetch() -> Column:
    """Check for a GET of the full file or of a non-probe byte range with distinct bounds."""
    has_span = expr("coalesce(byte_range_start <> byte_range_end, false)")
    return is_get() & (is_full_file_request() | (has_span & ~is_probe()))


def has_generic_agent() -> Column:
    """Check whether the user agent is a generic system player."""
    is_android, is_apple = (
        col("user_agent").contains(marker) for marker in GENERIC_AGENT_MARKERS
    )
    return is_android | is_apple


def download_id() -> Column:
    """Return the hex MD5 of ``encoded_ip^user_agent^episode_id``. Not unique across windows."""
    return md5(concat_ws("^", "encoded_ip", "user_agent", "episode_id"))
