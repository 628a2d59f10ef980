"""Map the columns of a host's request table to event fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif
from pyspark.sql.types import NumericType, StructField, TimestampType

from podtally.errors import MissingFieldError
from podtally.functions.log_text import LOG_FIELDS, merge_aliases, resolve_field
from podtally.functions.text import null_to_empty, trimmed, format_as_integer
from podtally.functions.times import format_time
from podtally.schemas import RANGE_FIELDS, TEXT_FIELDS


def select_request_fields(
    df: DataFrame, mappings: Mapping[str, str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Project a raw request table to the ``keep`` columns and one string column per log field.

    Column names are converted to snake case and resolved through ``mappings``, falling back to
    the built-in aliases. If several columns map to one field, the first non-empty value is used.
    Agent, method and episode are trimmed, with null treated as empty. Either ``ip`` or
    ``encoded_ip`` may be absent and is then null; any other missing field raises
    ``MissingFieldError``.
    """
    aliases = merge_aliases((mappings or {}).items())
    columns_by_field: dict[str, list[Column]] = {}
    for column in df.schema:
        if field := resolve_field(column.name, aliases):
            columns_by_field.setdefault(field, []).append(_as_text(column, field))

    optional = "ip" if "encoded_ip" in columns_by_field else "encoded_ip"
    missing = [
        field
        for field in LOG_FIELDS
        if field not in columns_by_field and field != optional
    ]
    if missing:
        raise MissingFieldError(
            f"No column of {df.columns} maps to {', '.join(missing)}. Add a mapping."
        )

    def build_field_expr(field: str) -> Column:
        if field not in columns_by_field:
            return lit(None).cast("string")
        *preferred, fallback = columns_by_field[field]
        text = coalesce(
            *[nullif(candidate, lit("")) for candidate in preferred], fallback
        )
        if field in TEXT_FIELDS:
            return trimmed(null_to_empty(text))
        return null_to_empty(text) if field == "ip" else text

    return df.select(
        *keep, *[build_field_expr(field).alias(field) for field in LOG_FIELDS]
    )


def _as_text(column: StructField, field: str) -> Column:
    value = col("`" + column.name.replace("`", "``") + "`")
    if field in RANGE_FIELDS and isinstance(column.dataType, NumericType):
        return format_as_integer(value)
    if isinstance(column.dataType, TimestampType):
        return format_time(value)
    return value.cast("string")
