"""Tests for column expressions and the log parser, using fixed and generated inputs."""

import hashlib
import io
import random
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from podtally.functions import log_text
from podtally.functions.addresses import (
    hash_address,
    ipv4_number,
    format_ipv4,
    network,
    resolve_salt,
)
from podtally.functions.log_syntax import read_records
from podtally.functions.text import parse_int32, trimmed
from podtally.functions.times import format_time, parse_time, utc_day, window_start
from podtally.session import temporary_settings
from tests import brute_force
from tests.awkward_tables import ADDRESSES, INVALID_RANGE_VALUES, INVALID_TIMESTAMPS

NO_ALIASES = log_text.merge_aliases([])


def evaluate(spark, texts, column_fn):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def generate_mutations(texts, alphabet, count=2_000):
    """Yield randomly mutated copies of valid strings as synthetic fuzz inputs."""
    rng = random.Random(1)
    for _ in range(count):
        text = rng.choice(texts)
        pos = rng.randrange(len(text) + 1)
        yield text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamps_use_utc_regardless_of_session_time_zone(spark, zone):
    valid = [
        "2024-03-10 02:30:00",
        "2024-11-03T01:30:00.000001",
        "2024-02-29T23:59:59.999999999Z",
        "2024-02-05T00:00:00.000000900+00:00",
        "1969-12-31T23:59:59.5-0330",
        "1500-06-01T12:00:00+17:59",
    ]
    texts = [
        *valid,
        *INVALID_TIMESTAMPS,
        None,
        *generate_mutations(valid, "019:-+.TZz \n٣"),
    ]
    expected = [
        ts and ts.isoformat() + "+00:00" for ts in map(brute_force.instant, texts)
    ]
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            evaluate(spark, texts, lambda text: format_time(parse_time(text)))
            == expected
        )
        days = evaluate(
            spark, ["1969-12-31T23:59:59.9Z"], lambda text: utc_day(parse_time(text))
        )
    assert days == [date(1969, 12, 31)]


@pytest.mark.parametrize(
    "offset, start",
    [
        (None, "2024-02-05T00:00:00"),
        (1_800, "2024-02-05T00:30:00"),
        (1_801, "2024-02-04T00:30:01"),
        (-3_600, "2024-02-04T23:00:00"),
        (90_000, "2024-02-04T01:00:00"),
    ],
)
def test_window_start_is_inclusive(spark, offset, start):
    def format_window_start(text):
        return format_time(window_start(parse_time(text), offset=offset))

    assert evaluate(spark, ["2024-02-05T00:30:00Z"], format_window_start) == [
        f"{start}+00:00"
    ]


def test_ipv4_number_accepts_only_strict_ipv4(spark):
    texts = [
        *ADDRESSES,
        "",
        None,
        *generate_mutations(["0.0.0.0", "255.249.100.9"], "0256. \n-٣"),
    ]
    assert evaluate(spark, texts, ipv4_number) == [
        brute_force.parse_ipv4(text) for text in texts
    ]
    valid = [text for text in texts if brute_force.parse_ipv4(text) is not None]
    assert evaluate(spark, valid, lambda text: format_ipv4(ipv4_number(text))) == valid


def test_parse_int32(spark):
    valid = {
        " +12\t": 12,
        "-2147483648": -(2**31),
        "0002147483647\x0b": 2**31 - 1,
        "-0": 0,
    }
    assert evaluate(spark, list(valid), parse_int32) == list(valid.values())
    assert set(
        evaluate(
            spark, [*INVALID_RANGE_VALUES, "", "12.", "\x0012", "+ 1"], parse_int32
        )
    ) == {None}


def test_trims_only_ascii_whitespace(spark):
    assert evaluate(spark, [" \t\n\x0b\x0c\ra b\r", "\xa0a\x00"], trimmed) == [
        "a b",
        "\xa0a\x00",
    ]


def test_explicit_salt_is_deterministic_and_missing_salt_is_random(spark):
    def hash_with_salt(salt):
        resolved_salt = resolve_salt(spark, salt)
        return evaluate(
            spark, ["1.2.3.4"] * 2, lambda ip: hash_address(ip, resolved_salt)
        )

    assert hash_with_salt("pepper") == [hashlib.md5(b"1.2.3.4|pepper").hexdigest()] * 2
    random_salt_hashes = [
        hash_with_salt(None),
        hash_with_salt(None),
        hash_with_salt(""),
    ]
    assert all(first == second for first, second in random_salt_hashes)
    assert len({first for first, _ in random_salt_hashes}) == 3


def test_network_normalizes_address_notations(spark):
    networks = {
        "1.2.3.0/24": [
            "1.2.3.4",
            "::ffff:1.2.3.9",
            "::FFFF:102:304",
            "0:0:0:0:0:ffff:1.2.3.4",
        ],
        "2001:db8:0:0::/64": ["2001:db8::1", "2001:0DB8:0000:0:1:2:3:4", "2001:db8::"],
        "2001:db8:0:7::/64": [
            "2001:db8::7:1:2:3:4",
            "2001:db8::7:1:2:3.4.5.6",
            "2001:db8:0:7::%a",
        ],
        "junk:80": ["junk:80"],
        "::ffff:1.2.3.999": ["::ffff:1.2.3.999"],
    }
    expected = [subnet for subnet, addresses in networks.items() for _ in addresses]
    assert evaluate(spark, sum(networks.values(), []), network) == expected


def parse_records(file_format, body):
    columns = (
        "position",
        "fault",
        "problem",
        "missing_bits",
        "extra_cells",
        *log_text.LOG_FIELDS,
    )
    parsed = log_text.record_rows(
        read_records(file_format, io.BytesIO(body)), NO_ALIASES
    )
    return [dict(zip(columns, row, strict=True)) for row in parsed]


@given(st.text("abAB1_ -.É\n", max_size=12))
def test_snake_case(key):
    assert log_text.to_snake_case(key) == brute_force.snake(key)


@given(
    st.lists(
        st.sampled_from(["a", ",", '"', '""', "\n", "\r\n", "\\", " "]), max_size=14
    )
)
def test_csv_parsing_matches_reference_parser(fragments):
    body = "user_agent,episode_id\n" + "".join(fragments)
    parsed = parse_records("csv", body.encode())
    try:
        expected = brute_force.parse_csv_rows(body)[1:]
    except ValueError:
        assert (parsed[-1]["position"], parsed[-1]["fault"]) == (0, "bad_csv")
    else:
        assert not any(row["fault"] for row in parsed)
        parsed = [row for row in parsed if row["position"]]
        records = [
            (row["extra_cells"], row["user_agent"], row["episode_id"]) for row in parsed
        ]
        assert records == [(len(row) > 2, *[*row, None][:2]) for row in expected]


@given(st.sampled_from(["csv", "json", "json-line"]), st.binary(max_size=60))
def test_parser_handles_arbitrary_bytes(file_format, body):
    assert parse_records(file_format, body)


def test_uses_first_non_empty_value_for_duplicate_or_aliased_keys():
    body = (
        b'{"method": "", "method": "GET", "httpMethod": "PUT", "byte_range_end": -7.9}'
    )
    (record,) = parse_records("json-line", body)
    assert (record["http_method"], record["byte_range_end"], record["ip"]) == (
        "GET",
        "-7",
        None,
    )


def test_long_csv_fields_are_not_truncated():
    agent = "x" * 500_000
    (record,) = parse_records("csv", f'user_agent\n"{agent}"'.encode())
    assert record["user_agent"] == agent
