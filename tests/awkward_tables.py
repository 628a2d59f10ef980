"""Synthetic data for all input tables, rich in ties, boundary cases and invalid values."""

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from tests.support import create_arrow_table

# The date range covers the New York DST transition, when clocks skip from 02:00 to 03:00.
START = datetime(2024, 3, 8)

AGENTS = [
    *[
        "Tuner/1",
        "Tuner/2",
        "x TunerKit",
        "Wave/3",
        "Wave/3 SneakBot",
        "Écoute ラジオ 😀",
    ]
    * 2,
    *["okhttp/4.1", "AppleCoreMedia/1 (Watch)", "AppleCoreMedia/1 (Phone)"] * 4,
    *["Crawler/9", "SneakBot", "", " ", "\t\x0b", "\xa0", " Tuner/1", "OKHTTP/4", "￿"],
    *[
        'say "hi", ok',
        "Line/1\nBreak",
        "Line/1\rBreak",
        "a^b||c\\d",
        "Nobody/1",
        "Nobody/2",
    ],
]
EPISODES = [
    "e0",
    "e0",
    "e0",
    *[f"e{n}" for n in range(1, 14)],
    "",
    "E0",
    'a,"b"\r\nc',
    " #ü ",
]
METHODS = ["GET"] * 8 + ["get", "gEt", " GET", "HEAD", "POST", ""]
BYTE_RANGES = [
    *[
        (None, None),
        (0, 0),
        (0, None),
        (None, 0),
        (0, 1),
        (0, 1),
        (7, 1),
        (1, 0),
        (5, 5),
    ],
    *[
        (None, 9),
        (9, None),
        (0, 499),
        (500, 999),
        (400, 600),
        (800, 200),
        (-50, 20),
        (-9, -3),
    ],
    *[
        (0, 2**31 - 1),
        (-(2**31), 2**31 - 1),
        (4_000_000, 9_000_000),
        (8_000_000, 8_500_000),
    ],
]
SECONDS = [
    0,
    1,
    9,
    10,
    299,
    300,
    301,
    599,
    1799,
    1800,
    3599,
    3600,
    9000,
    86100,
    86101,
    86399,
]
INVALID_TIMESTAMPS = [
    *["", "-", "2024-02-30T10:00:00Z", "2024-03-08T24:00:00Z", "2024-03-08T10:00:60Z"],
    *["2024-03-08", " 2024-03-08T10:00:00Z", "2024-03-08T10:00:00Z\n", "1709892000"],
    *[
        "2024-03-08T10:00:00+18:01",
        "2024-03-08T10:00:00.Z",
        "2024-03-08T10:00:00.1234567890Z",
    ],
]
ADDRESSES = [
    *[
        "1.2.3.4",
        "1.2.3.4",
        "1.2.3.5",
        "9.255.255.255",
        "10.0.0.0",
        "10.0.0.7",
        "10.1.0.255",
    ],
    *[
        "10.1.1.0",
        "10.2.0.0",
        "255.255.255.255",
        "0.0.0.0",
        "010.0.0.1",
        " 10.0.0.1",
        "20.0.0.5",
    ],
    *["10.0.0.1:80", "10.0.0.256", "2001:db8::1", "junk"],
]
INVALID_RANGE_VALUES = [
    " ",
    "12.5",
    "1e3",
    "2147483648",
    "-",
    "1,024",
    "0x10",
    "１２",
    "1_000",
]

RULES = [
    {
        "rule_no": 5,
        "user_agents": ["^Crawler", None, "^ $"],
        "bot": True,
        "app": "Crawler",
    },
    {
        "rule_no": 7,
        "user_agents": ["^Tuner/", "TunerKit", "^Tuner/"],
        "app": "Tuner",
        "os": "a",
    },
    {"rule_no": 8, "user_agents": [], "app": "Empty"},
    {
        "rule_no": 10,
        "user_agents": [r"^Wave/\d"],
        "app": 'Wave, the "Easy" One',
        "device": "*",
    },
    {"rule_no": 11, "user_agents": [r"\(Watch\)"], "device": "watch", "os": "wrist"},
    {"rule_no": 12, "user_agents": ["^okhttp"], "device": "phone", "bot": False},
    {"rule_no": 13, "user_agents": ["ラジオ", r"it's \$\{x\}"], "app": "Écoute"},
    {"rule_no": 14, "user_agents": ["^Line/.+Break"], "app": "Line"},
    {"rule_no": 20, "user_agents": ["SneakBot"], "bot": True},
    {"rule_no": 21, "user_agents": ["^Tuner/2", "^$"], "app": "Shadowed"},
]
CANDIDATE_RULES = [
    {"rule_no": 1, "user_agents": ["SneakBot", "^Tuner/2"], "bot": True},
    {"rule_no": 2, "user_agents": ["^Crawler"], "app": "Reader"},
    {"rule_no": 3, "user_agents": ["^Tuner/", "^Nobody"], "app": "Tuner Two"},
]
RANGES = [
    ("10.0.0.0", "10.1.0.255", "Cloud"),
    ("10.0.0.0", "10.1.0.255", "Cloud"),
    ("10.0.0.4", "10.0.0.7", "Rack"),
    ("10.0.0.6", "10.0.0.9", None),
    ("10.1.1.1", "10.1.255.255", "Edge"),
    ("10.2.0.0", "10.2.0.0", "Edge"),
    ("255.255.255.0", "255.255.255.255", "Top"),
    ("20.0.0.9", "20.0.0.1", "Reversed"),
    ("020.0.0.1", "20.0.0.9", "Padded"),
    ("2001:db8::", "2001:db8::ff", "Six"),
]
SOURCE_KEYS = {
    1: "ipAddress userAgent method startedAt enclosureUrl byteRangeStart byteRangeEnd",
    2: "IPAddress UserAgent HTTPMethod Timestamp EnclosureURL ByteRangeStart ByteRangeEnd",
    3: "encodedIp useragent verb timestamp object.path byte_range_start byte_range_end",
    99: "ip user_agent http_method timestamp episodeID byte_range_start byte_range_end",
}
SOURCES = [
    (1, None, [("StartedAt", "timestamp")]),
    (2, -19_800, None),
    (
        3,
        90_000,
        [
            *[
                ("verb", "nothing"),
                ("verb", "http_method"),
                ("verb", None),
                (None, "ip"),
            ],
            *[
                ("object.path", "episode_id"),
                ("method", "delivery"),
                ("extra", "UserAgent"),
            ],
        ],
    ),
]
EDGE_CASE_FILES = [
    *[
        ("csv", body)
        for body in ("", "\n\r\n", "a,b\n", 'a,b\n1,"2', 'a,b\n"1"x,2', "a\n1,2")
    ],
    *[
        ("json", body)
        for body in ("", "[]", " [ ] ", "{}", "[1]", "[{}]", "[[]]", "[{}] x")
    ],
    *[("json", body) for body in ('[{"a": NaN}]', "[{'a': 1}]", "null", '[{"a": 1},]')],
    *[
        ("json-line", body)
        for body in ("", "\n", "{}", "{}\n\n{}", "{} {}", "[{}]", "{}\r\n")
    ],
    ("xml", "<log/>"),
    ("CSV", "a,b\n"),
]


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    tables = {
        "request_events": _events(rng),
        "access_log": _generate_access_log(rng),
        "log_uploads": _generate_uploads(rng),
        "log_sources": [
            {"source_id": source_id, "window_offset": offset, "mappings": mappings}
            for source_id, offset, mappings in SOURCES
        ],
        "agent_rules": rng.sample(RULES, len(RULES)),
        "agent_rules_next": CANDIDATE_RULES,
        "datacenter_ranges": [
            dict(zip(("range_start", "range_end", "owner_name"), row)) for row in RANGES
        ],
        "episode_catalog": _generate_catalog(rng),
        "dashboard_claims": _generate_claims(rng),
    }
    for name, records in tables.items():
        pq.write_table(
            create_arrow_table(name, records), f"{output_dir}/{name}.parquet"
        )


def _random_timestamp(rng):
    day = rng.choice([-8, -7, 0, 0, 1, 1, 2, 2, 3, 5, 9, 10, 17])
    micros = rng.choice([0, 0, 0, 1, 500_000, 999_999])
    return START + timedelta(days=day, seconds=rng.choice(SECONDS), microseconds=micros)


def _format_timestamp(rng, timestamp):
    minutes = rng.choice([None, 0, 0, 330, -210, 18 * 60])
    if minutes is None:
        return timestamp.isoformat(sep=rng.choice("T "))
    local = timestamp.replace(tzinfo=timezone.utc).astimezone(
        timezone(timedelta(minutes=minutes))
    )
    return rng.choice(
        [
            local.isoformat(),
            local.isoformat().replace("+00:00", "Z"),
            local.strftime("%Y-%m-%dT%H:%M:%S.%f987%z"),
        ]
    )


def _events(rng):
    def random_event(timestamp, **overrides):
        start, end = rng.choice(BYTE_RANGES)
        delay = rng.choice([-90_000, -5, 0, 1, 300, 300, 3_601, 86_400, 600_000])
        return {
            "encoded_ip": rng.choice(["gateway"] * 4 + ["", "a", "b", "c", "d", "e^f"]),
            "user_agent": rng.choice(AGENTS),
            "http_method": rng.choice(METHODS),
            "event_time": _format_timestamp(rng, timestamp),
            "episode_id": rng.choice(EPISODES),
            "byte_range_start": start,
            "byte_range_end": end,
            "delivered_at": timestamp.replace(microsecond=0) + timedelta(seconds=delay),
            **overrides,
        }

    full_get = {"http_method": "GET", "byte_range_start": None, "byte_range_end": None}
    events = [random_event(_random_timestamp(rng)) for _ in range(2_000)]
    repeat_listener = {"encoded_ip": "a", "user_agent": "Tuner/1"}
    events += [
        random_event(_random_timestamp(rng), **repeat_listener, episode_id=f"e{n % 3}")
        for n in range(500)
    ]
    events += [random_event(START, event_time=text) for text in INVALID_TIMESTAMPS]
    events += [
        random_event(datetime(1969, 12, 31, 23, 59, n, 5), encoded_ip="a")
        for n in range(30, 60)
    ]
    for text in ("0001-01-02T00:00:00Z", "9999-12-30T12:00:00Z"):
        events.append(
            random_event(
                START, event_time=text, episode_id="e1", **repeat_listener, **full_get
            )
        )
    for day, burst_size in ((2, 12), (3, 10), (9, 9)):
        burst_time = START + timedelta(days=day, hours=5)
        burst_fields = {"user_agent": "Wave/3", "episode_id": "e5", **full_get}
        events += [
            random_event(burst_time, encoded_ip=f"burst{n}", **burst_fields)
            for n in range(burst_size)
        ]
    for agent_id in [*range(12), *range(20, 23)]:
        for ip_index in (agent_id, agent_id + 1):
            roaming_listener = {
                "encoded_ip": f"moved{ip_index * 7 % 25}",
                "user_agent": f"Tuner/1 id{agent_id}",
            }
            events.append(
                random_event(START, episode_id="e1", **roaming_listener, **full_get)
            )
    return events + rng.sample(events, 100)


def _generate_request(rng, invalid_rate):
    def maybe_corrupt(value, invalid_values):
        return rng.choice(invalid_values) if rng.random() < invalid_rate else value

    start, end = rng.choice(BYTE_RANGES)
    return [
        maybe_corrupt(rng.choice(ADDRESSES), ["", None]),
        maybe_corrupt(rng.choice(AGENTS), [None]),
        maybe_corrupt(rng.choice(METHODS), [None]),
        maybe_corrupt(
            _format_timestamp(rng, _random_timestamp(rng)), [*INVALID_TIMESTAMPS, None]
        ),
        maybe_corrupt(rng.choice(EPISODES[:5] + EPISODES[-4:]), [None]),
        maybe_corrupt(start, INVALID_RANGE_VALUES),
        maybe_corrupt(end, INVALID_RANGE_VALUES),
    ]


def _format_range_value(rng, value):
    if isinstance(value, int):
        return rng.choice([str(value), f" {value:+}\t", f"{value:012}"])
    return value or rng.choice(["", None])


def _generate_access_log(rng):
    text_columns = [
        "ip_address",
        "user_agent",
        "http_method",
        "started_at",
        "enclosure_url",
    ]
    records = []
    for request_id in rng.sample(range(10_000), 2_500):
        *text_values, start, end = _generate_request(rng, 0.03)
        if request_id % 50 == 0:
            text_values[:2] = f"7.7.{request_id % 3}.{request_id % 4}", rng.choice(
                ["", "", "Wave/3"]
            )
        records.append(
            {
                "request_id": request_id,
                **dict(zip(text_columns, text_values)),
                "byte_range_start": _format_range_value(rng, start),
                "byte_range_end": _format_range_value(rng, end),
                "country": rng.choice(["XA", " xa", "XB", "", None]),
                "region_code": rng.choice(["r1", "R1\t", "r2", " ", None]),
            }
        )
    return records + rng.sample(records, 100)


def _build_csv_body(rng, keys, requests):
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
    writer.writerow(["Method", *keys])
    for *text_values, start, end in requests:
        range_values = [_format_range_value(rng, start), _format_range_value(rng, end)]
        row = [rng.choice(["", "", "HEAD"]), *text_values, *range_values]
        writer.writerow(
            rng.choices([row, row[:-2], [*row, ""], []], [200, 10, 1, 5])[0]
        )
    return buffer.getvalue()


def _generate_json_objects(rng, keys, requests):
    for *text_values, start, end in requests:
        range_values = [
            (
                rng.choice([value, value * 0.999, _format_range_value(rng, value)])
                if isinstance(value, int)
                else value
            )
            for value in (start, end)
        ]
        record = {
            "extra": {"ip": "10.0.0.1"},
            **dict(zip(keys, text_values + range_values)),
        }
        if rng.random() < 0.01:
            record[rng.choice(keys)] = rng.choice([True, 7, [], {}, 1e300])
        if rng.random() < 0.005:
            del record[rng.choice(keys)]
        yield json.dumps(record, ensure_ascii=rng.random() < 0.5)


def _generate_uploads(rng):
    files = [(1, file_format, body) for file_format, body in EDGE_CASE_FILES]
    for _ in range(150):
        source_id = rng.choice(list(SOURCE_KEYS))
        keys = SOURCE_KEYS[source_id].split()
        requests = [_generate_request(rng, 0.002) for _ in range(rng.randrange(30))]
        json_objects = list(_generate_json_objects(rng, keys, requests))
        bodies = {
            "csv": _build_csv_body(rng, keys, requests),
            "json": "[\n" + ",\n".join(json_objects) + "]",
            "json-line": rng.choice(["\n", "\r\n"]).join(json_objects),
        }
        files.append((source_id, *rng.choice(list(bodies.items()))))
    files += rng.choices(files, k=40)
    return [
        {
            "upload_id": upload_id,
            "source_id": source_id,
            "file_name": f"log{upload_id % 5}",
            "file_format": file_format,
            "received_at": START + timedelta(hours=rng.randrange(9)),
            "body": body,
        }
        for upload_id, (source_id, file_format, body) in zip(
            rng.sample(range(999), 999), files
        )
    ]


def _generate_catalog(rng):
    media_specs = [
        (1_000, 100),
        (1_000, 30),
        (10_000_000, 200),
        (2**40, 2**31 - 1),
        (1, 1),
        (600, 0),
    ]
    media_specs += [(None, 60), (0, 60), (1_000, None)]
    episodes = [*(f"e{n}" for n in range(12)), "", 'a,"b"\r\nc', "unheard"]
    return [
        {
            "episode_id": episode_id,
            "show_id": index % 9 - 1,
            "published_at": None if index == 4 else _random_timestamp(rng),
            "file_bytes": media_specs[index % len(media_specs)][0],
            "duration_seconds": media_specs[index % len(media_specs)][1],
        }
        for index, episode_id in enumerate(episodes)
    ]


def _generate_claims(rng):
    return [
        {
            "claim_id": claim_id,
            "show_id": rng.randrange(-1, 10),
            "claim_day": _random_timestamp(rng).date()
            + timedelta(days=rng.choice([0, 0, 1])),
            "claimed_downloads": rng.choice([None, 0, 1, 2, 3, 50]),
            "reported_at": START + timedelta(hours=rng.randrange(2)),
        }
        for claim_id in rng.sample(range(1_000), 250)
    ]
