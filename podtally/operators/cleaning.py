"""Validation and anonymisation of requests, shared by log tables, log files and streams.

The input has one string column per log field, as produced by ``fields.select_request_fields``
and ``log_records.split_records``. A null ``ip`` means that the request came with an
``encoded_ip`` instead. A null byte range bound is treated as empty; any other null is invalid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, struct, when

from podtally.functions.addresses import hash_address
from podtally.functions.text import parse_int32
from podtally.functions.times import format_time, parse_time, parse_unix_time
from podtally.operators.columns import with_columns_no_pushdown
from podtally.operators.datacenters import DatacenterList
from podtally.schemas import EVENT_FIELDS

# Validation failure conditions. Each entry's position determines its bit in ``fault_bits``.
FAULT_CONDITIONS = {
    "ip": "coalesce(ip, encoded_ip, '') = ''",
    "user_agent": "user_agent IS NULL",
    "http_method": "http_method IS NULL",
    "timestamp": "event_ts IS NULL",
    "episode_id": "episode_id IS NULL",
    "byte_range_start": "_start IS NULL AND byte_range_start <> ''",
    "byte_range_end": "_end IS NULL AND byte_range_end <> ''",
    "extra_cells": "extra_cells",
}


def validate_requests(
    requests: DataFrame, datacenters: DatacenterList | None, unix_times: bool = False
) -> DataFrame:
    """Parse and validate requests without dropping any rows.

    Adds ``listed``, ``event_ts`` and ``fault_bits``, which is 0 for a valid request. Byte range
    bounds are parsed as integers. With ``unix_times``, Unix epoch seconds are also accepted.
    """
    if "extra_cells" not in requests.columns:
        requests = requests.withColumn("extra_cells", lit(False))
    event_ts = parse_time(col("timestamp"))
    if unix_times:
        event_ts = coalesce(event_ts, parse_unix_time(col("timestamp")))
    unlisted = requests.withColumn("listed", lit(False))
    parsed = with_columns_no_pushdown(
        datacenters.mark_listed(requests) if datacenters else unlisted,
        event_ts=event_ts,
        _start=parse_int32(col("byte_range_start")),
        _end=parse_int32(col("byte_range_end")),
    )
    bitmask_sql = " + ".join(
        f"if({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(FAULT_CONDITIONS.values())
    )
    return parsed.withColumns(
        {
            "fault_bits": expr(bitmask_sql),
            "byte_range_start": col("_start"),
            "byte_range_end": col("_end"),
        }
    ).drop("_start", "_end", "extra_cells")


def decode_fault_bits(fault_bits: Column) -> Column:
    """Decode the bitmask into a comma-separated list of the fields that failed validation."""
    names = [
        when(fault_bits.bitwiseAND(1 << bit) > 0, name)
        for bit, name in enumerate(FAULT_CONDITIONS)
    ]
    return concat_ws(",", *names)


def is_accepted() -> Column:
    """Return a predicate for valid, non-datacenter requests, which become events."""
    return expr("NOT listed AND fault_bits = 0")


def is_rejected() -> Column:
    """Return a predicate for invalid requests. Datacenter requests are exempt from all checks."""
    return expr("NOT listed AND fault_bits <> 0")


def get_accepted_requests(
    requests: DataFrame, datacenters: DatacenterList
) -> DataFrame:
    """Return valid, non-datacenter requests, still including their raw IP address."""
    return validate_requests(requests, datacenters).filter(is_accepted())


def get_rejected_requests(
    requests: DataFrame,
    datacenters: DatacenterList,
    salt: Column | None = None,
    unix_times: bool = False,
) -> DataFrame:
    """Return invalid requests with their ``faults`` and original values, without raw IPs.

    If ``salt`` is given, ``encoded_ip`` is included so they can be reprocessed into events later.
    """
    columns = requests.drop("ip", "encoded_ip").columns
    if salt is not None:
        columns.append(
            when(expr(f"NOT ({FAULT_CONDITIONS['ip']})"), _encoded_ip_expr(salt)).alias(
                "encoded_ip"
            )
        )
    return (
        validate_requests(
            requests.withColumn("_cells", struct(*columns)), datacenters, unix_times
        )
        .filter(is_rejected())
        .select(decode_fault_bits(col("fault_bits")).alias("faults"), "_cells.*")
    )


def anonymise(validated: DataFrame, salt: Column, *keep: str) -> DataFrame:
    """Hash raw IP addresses and select the ``keep`` columns and the seven event fields."""
    return validated.withColumns(
        {"encoded_ip": _encoded_ip_expr(salt), "event_time": format_time("event_ts")}
    ).select(*keep, *EVENT_FIELDS)


def _encoded_ip_expr(salt: Column) -> Column:
    return coalesce(hash_address(col("ip"), salt), "encoded_ip")
