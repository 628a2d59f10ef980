"""IP address arithmetic and salted hashing of client addresses."""

import secrets

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    lower,
    md5,
    regexp_replace,
    shiftright,
    size,
    split,
    split_part,
    substring_index,
    transform,
    when,
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
_IPV6_PATTERN = r"\A(?:[0-9a-f]{0,4}:){2,8}(?:[0-9a-f]{0,4}|[0-9.]{7,15})\z"


def is_ipv4(address: Column) -> Column:
    """Check for four dotted octets (0-255) with no leading zeros or surrounding characters."""
    return address.rlike(_IPV4)


def ipv4_number(address: Column) -> Column:
    """Convert a valid IPv4 address to an integer. Return null otherwise, including for IPv6."""
    ip_int = substring_index(address, ".", 1).try_cast("long")
    for position in (2, 3, 4):
        octet = substring_index(substring_index(address, ".", position), ".", -1)
        ip_int = ip_int * 256 + octet.try_cast("long")
    return when(is_ipv4(address), ip_int)


def format_ipv4(ip_int: Column | str) -> Column:
    """Format an integer IPv4 address in dotted-decimal notation."""
    return concat_ws(".", *[shiftright(ip_int, bits) % 256 for bits in (24, 16, 8, 0)])


def ipv4_block(address: Column) -> Column:
    """Return an IPv4 address's /24 CIDR block, such as ``240.1.2.0/24``, or null if invalid."""
    return when(
        is_ipv4(address), concat(substring_index(address, ".", 3), lit(".0/24"))
    )


def network(address: Column) -> Column:
    """Return the /24 subnet for IPv4 and IPv4-mapped addresses, or the /64 for other IPv6.

    Equivalent notations normalize to the same string. Non-IP values are returned unchanged.
    """
    normalized = lower(substring_index(address, "%", 1))
    parts = split(normalized, "::")
    head, tail = (array_remove(split(get(parts, index), ":"), "") for index in (0, 1))
    num_omitted = 8 - size(head) - size(tail) - normalized.contains(".").cast("int")
    hextets = coalesce(concat(head, array_repeat(lit("0"), num_omitted), tail), head)
    expanded = regexp_replace(array_join(hextets, ":"), r"(?<![^:])0+(?=\w)", "")

    def get_ipv6_subnet(ip: Column) -> Column:
        high, low = (conv(split_part(ip, lit(":"), lit(x)), 16, 10) for x in (7, 8))
        dotted_quad = format_ipv4(high.try_cast("long") * 65_536 + low.try_cast("long"))
        mapped_ipv4 = when(ip.contains("."), substring_index(ip, ":", -1)).otherwise(
            dotted_quad
        )
        prefix = concat(substring_index(ip, ":", 4), lit("::/64"))
        return when(
            ip.startswith("0:0:0:0:0:ffff:"), ipv4_block(mapped_ipv4)
        ).otherwise(prefix)

    ipv6_subnet = when(
        normalized.rlike(_IPV6_PATTERN), transform(array(expanded), get_ipv6_subnet)[0]
    )
    return coalesce(ipv4_block(address), ipv6_subnet, address)


def hash_address(address: Column, salt: Column) -> Column:
    """Pseudonymize an address as the hex MD5 of ``address|salt``, preserving equality."""
    return md5(concat(address, lit("|"), salt))


def resolve_salt(spark: SparkSession, salt: str | None = None) -> Column:
    """Return a single salt for all rows, generating a random one if ``salt`` is None or empty.

    The value is passed as a scalar subquery on a one-row table. A literal would appear in every
    query plan and leak into Spark's event log.
    """
    return spark.createDataFrame(
        pa.table({"salt": [salt or secrets.token_hex(16)]})
    ).scalar()
