"""Infer the mapping from a new host's raw keys to event fields by profiling their values.

Each value is classified by format, and each key maps to the field that most of its values resemble.
Byte range starts and ends are both integers. They are distinguished from each other, and from sizes
or status codes, by player request patterns: ranges start at 0, probes end at 1, and even-sized
chunks start at even offsets and end at odd ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    isnotnull,
    length,
    lit,
    nullif,
    sort_array,
    struct,
    try_divide,
    when,
)

from podtally.functions.addresses import is_ipv4
from podtally.functions.text import trimmed
from podtally.functions.times import parse_time
from podtally.operators.columns import with_columns_no_pushdown
from podtally.operators.uploads import list_upload_cells
from podtally.sources.folders import claim_output_path
from podtally.sources.scratch import checkpoint_eagerly, stage_to_parquet
from podtally.sources.tables import write_table

_IPV6_PATTERN = r"\A(?=.*::|(?:.*:){7})[0-9A-Fa-f:.]{3,45}\z"
_HASH_PATTERN = r"\A(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})\z"
_HTTP_METHOD_PATTERN = r"(?i)\A(?:GET|HEAD|POST|PUT|PATCH|DELETE|OPTIONS)\z"
_MEDIA_FILE_PATTERN = (
    r"(?i)\A[^\s?#]*\.(?:mp3|m4a|m4v|mp4|aac|ogg|opus|wav|flac)(?:[?#]|\z)"
)
_PRODUCT_VERSION_PATTERN = r"\A[^/:]+/v?\d"


def suggest_fields(uploads: DataFrame) -> DataFrame:
    """Return each source's raw keys with their ``builtin_field`` and inferred ``suggested_field``.

    All records of all well-formed uploads are profiled. A key with no values, or with free-form ids
    or numbers, keeps its built-in field unless that field is inferred for another key in its source.
    """
    number = col("value").try_cast("double")
    cells = list_upload_cells(uploads).withColumn(
        "value", nullif(trimmed(col("value")), lit(""))
    )
    profiles = stage_to_parquet(
        with_columns_no_pushdown(cells, look=_classify_value(col("value"), number))
        .groupBy("upload_id", "source_id", "raw_key", "event_field", "look")
        .agg(F.sum("cells").alias("cells"), F.max(col("cells") > 1).alias("repeats")),
        "value-looks",
    )
    valid_profiles = profiles.join(
        profiles.filter("raw_key IS NULL"), "upload_id", "left_anti"
    )

    def fraction(*value_types: str) -> Column:
        match_count = F.sum(
            when(col("look").isin(*value_types), col("cells")).otherwise(0)
        )
        return try_divide(match_count, F.sum(when(isnotnull("look"), col("cells"))))

    is_numeric = fraction("zero", "one", "even", "odd") >= 0.8
    inferred_field = coalesce(
        *[
            when(fraction(name) >= 0.5, name)
            for name in ("ip", "http_method", "timestamp")
        ],
        *[when(fraction(name) >= 0.3, name) for name in ("episode_id", "user_agent")],
        when((fraction("hash") >= 0.5) & F.max("repeats"), "encoded_ip"),
        when(
            is_numeric & (fraction("one") >= 0.02) & (fraction("odd") > 0),
            "byte_range_end",
        ),
        when(is_numeric & (fraction("zero") >= 0.1), "byte_range_start"),
    )
    keys = valid_profiles.groupBy("source_id", "raw_key", "event_field").agg(
        inferred_field.alias("guess")
    )
    assigned_fields = collect_set("guess").over(Window.partitionBy("source_id"))
    fallback_field = when(
        ~array_contains(assigned_fields, col("event_field")), col("event_field")
    )
    return keys.select(
        "source_id",
        "raw_key",
        col("event_field").alias("builtin_field"),
        coalesce("guess", fallback_field).alias("suggested_field"),
    )


def propose_mappings(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Write each source's ``mappings`` to ``<output_dir>/mappings`` and return the suggestions.

    The preparation jobs can read this table directly. It lists only keys whose built-in field is
    wrong or missing, and maps misleadingly named keys with no suggested field to ``extra``.
    """
    suggestions = checkpoint_eagerly(suggest_fields(uploads))
    entry = struct(
        "raw_key", coalesce("suggested_field", lit("extra")).alias("target_field")
    )
    override = when(expr("suggested_field IS DISTINCT FROM builtin_field"), entry)
    mappings = sort_array(collect_list(override)).alias("mappings")
    path = claim_output_path(uploads.sparkSession, output_dir, "mappings")
    write_table(suggestions.groupBy("source_id").agg(mappings), path)
    return suggestions


def _classify_value(value: Column, number: Column) -> Column:
    return (
        when(number == 0, "zero")
        .when(number == 1, "one")
        .when(value.rlike(_HASH_PATTERN), "hash")
        .when(number.isNotNull(), when(F.abs(number % 2) < 1, "even").otherwise("odd"))
        .when(
            is_ipv4(value) | ((length(value) <= 45) & value.rlike(_IPV6_PATTERN)), "ip"
        )
        .when(value.rlike(_HTTP_METHOD_PATTERN), "http_method")
        .when(parse_time(value).isNotNull(), "timestamp")
        .when(value.rlike(_MEDIA_FILE_PATTERN), "episode_id")
        .when(value.rlike(_PRODUCT_VERSION_PATTERN), "user_agent")
        .when(value.isNotNull(), "other")
    )
