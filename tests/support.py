"""Synthetic test data builders and helpers for comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from podtally.sources.tables import TABLE_SCHEMAS

RULES = [
    {"rule_no": 1, "user_agents": ["^Crawler"], "bot": True},
    {
        "rule_no": 2,
        "user_agents": ["^Tuner/", "TunerKit"],
        "app": "Tuner",
        "device": "phone",
    },
    {
        "rule_no": 3,
        "user_agents": ["^Wave/"],
        "app": 'Wave, the "Easy" One',
        "os": "tide",
    },
    {"rule_no": 4, "user_agents": ["AppleCoreMedia"], "device": "watch", "os": "wrist"},
    {"rule_no": 5, "user_agents": ["SneakBot"], "bot": True},
]
RANGES = [{"range_start": "10.0.0.0", "range_end": "10.1.0.255", "owner_name": "Cloud"}]
EVENT_AVRO_FIELDS = [
    ("encoded_ip", "string"),
    ("user_agent", "string"),
    ("http_method", "string"),
    ("timestamp", "string"),
    ("episode_id", "string"),
    ("byte_range_start", ["int", "null"]),
    ("byte_range_end", ["int", "null"]),
]
DOWNLOAD_AVRO_FIELDS = [
    (x, "string") for x in "id encoded_ip user_agent timestamp episode_id app".split()
]

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_RULE_TYPES = dict(
    rule_no=_LONG,
    user_agents=pa.list_(_TEXT),
    app=_TEXT,
    device=_TEXT,
    os=_TEXT,
    bot=pa.bool_(),
    description=_TEXT,
)
ARROW_TYPES = {
    "request_events": dict(
        encoded_ip=_TEXT,
        user_agent=_TEXT,
        http_method=_TEXT,
        event_time=_TEXT,
        episode_id=_TEXT,
        byte_range_start=_INT,
        byte_range_end=_INT,
        delivered_at=_TIME,
    ),
    "access_log": dict(
        request_id=_LONG,
        ip_address=_TEXT,
        user_agent=_TEXT,
        http_method=_TEXT,
        started_at=_TEXT,
        enclosure_url=_TEXT,
        byte_range_start=_TEXT,
        byte_range_end=_TEXT,
        country=_TEXT,
        region_code=_TEXT,
    ),
    "log_uploads": dict(
        upload_id=_LONG,
        source_id=_LONG,
        file_name=_TEXT,
        file_format=_TEXT,
        received_at=_TIME,
        body=_TEXT,
    ),
    "log_sources": dict(
        source_id=_LONG,
        source_name=_TEXT,
        window_offset=_INT,
        mappings=pa.list_(pa.struct({"raw_key": _TEXT, "target_field": _TEXT})),
    ),
    "agent_rules": _RULE_TYPES,
    "agent_rules_next": _RULE_TYPES,
    "datacenter_ranges": dict(
        range_start=_TEXT, range_end=_TEXT, owner_name=_TEXT, owner_url=_TEXT
    ),
    "episode_catalog": dict(
        episode_id=_TEXT,
        show_id=_LONG,
        title=_TEXT,
        published_at=_TIME,
        file_bytes=_LONG,
        duration_seconds=_INT,
    ),
    "dashboard_claims": dict(
        claim_id=_LONG,
        show_id=_LONG,
        claim_day=pa.date32(),
        claimed_downloads=_LONG,
        reported_at=_TIME,
    ),
}


def create_arrow_table(table_name, records):
    return pa.Table.from_pylist(list(records), pa.schema(ARROW_TYPES[table_name]))


def create_df(spark, table_name, records):
    """Create a DataFrame from dicts using the table's schema. Missing columns are null."""
    return spark.createDataFrame(
        create_arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def make_event(time="2024-02-05T10:00:00Z", delivered="2024-02-05T12:00:00", **fields):
    """Build a full-file GET request event, with optional field overrides."""
    return {
        "encoded_ip": "home",
        "user_agent": "Tuner/1",
        "http_method": "GET",
        "event_time": time,
        "episode_id": "one.mp3",
        "delivered_at": datetime.fromisoformat(delivered),
        **fields,
    }


def make_upload(upload_id, episode_id):
    """Build a CSV upload containing one valid request for the episode."""
    header = (
        "ip,user_agent,http_method,timestamp,episode_id,byte_range_start,byte_range_end"
    )
    return {
        "upload_id": upload_id,
        "source_id": 1,
        "file_format": "csv",
        "received_at": datetime(2024, 2, 5),
        "body": f"{header}\n1.2.3.4,Tuner/1,GET,2024-02-05T10:00:00Z,{episode_id},,",
    }


def format_unix_time(unix_seconds):
    return datetime.fromtimestamp(unix_seconds, timezone.utc).isoformat()


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def rows(result):
    """Convert a DataFrame or a list of rows to a sorted list of tuples."""
    records = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, records), key=repr)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected), set(actual) ^ set(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) else a == b
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def get_file_mtimes(folder):
    """Map each non-hidden file under the folder to its modification time."""
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        str(path): path.stat().st_mtime_ns for path in paths if path.name[0] not in "._"
    }


def read_avro_fields(folder):
    """Read the schema fields from the folder's Avro file headers, asserting that all match."""
    schemas = []
    for path in Path(folder).glob("*.avro"):
        content = path.read_bytes()
        assert content.startswith(b"Obj\x01")
        text = content[content.index(b'{"type"') :].decode(errors="replace")
        fields = json.JSONDecoder().raw_decode(text)[0]["fields"]
        schemas.append([(field["name"], field["type"]) for field in fields])
    assert schemas and schemas.count(schemas[0]) == len(schemas)
    return schemas[0]


def count_rows_written(folder, previous_mtimes):
    """Count rows in the folder's Parquet files written since a ``get_file_mtimes`` snapshot."""
    paths = [
        path for path, _ in get_file_mtimes(folder).items() - previous_mtimes.items()
    ]
    return sum(
        pq.read_metadata(path).num_rows for path in paths if path.endswith(".parquet")
    )


def get_final_plan(result):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a chosen point."""


@contextmanager
def stopping_at(owner, method, when=lambda *args, **kwargs: True):
    """Patch a method to raise ``SimulatedCrash`` instead of running for calls matching ``when``."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash(method)
        return original(*args, **kwargs)

    setattr(owner, method, inject_failure)
    try:
        yield
    finally:
        setattr(owner, method, original)
