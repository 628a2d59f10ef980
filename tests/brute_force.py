"""Naive Python reference implementations of logic not covered by SQL.

They share no code with the package under test.
"""

import hashlib
import ipaddress
import json
import re
from collections import defaultdict
from datetime import datetime, timedelta
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

WHITESPACE = " \t\n\x0b\x0c\r"
TEXT_FIELDS = ("user_agent", "http_method", "episode_id")
RANGE_FIELDS = ("byte_range_start", "byte_range_end")
FIELDS = {"ip", "encoded_ip", "timestamp", *TEXT_FIELDS, *RANGE_FIELDS}
ALIASES = {
    "ip": ["ipaddress", "ip_address"],
    "user_agent": ["useragent"],
    "encoded_ip": ["encodedip"],
    "episode_id": ["enclosureurl", "enclosure_url"],
    "http_method": ["method"],
}


def instant(text):
    """Parse a timestamp string into a naive UTC datetime, or return None if it is invalid."""
    match = isinstance(text, str) and re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)[T ](\d\d):(\d\d):(\d\d)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d):?(\d\d))?",
        text,
        re.ASCII,
    )
    if not match:
        return None
    *datetime_parts, fraction, sign, hours, minutes = match.groups("0")
    utc_offset = timedelta(hours=int(hours), minutes=int(minutes))
    if int(minutes) > 59 or utc_offset > timedelta(hours=18):
        return None
    try:
        local = datetime(*map(int, datetime_parts), int(fraction.ljust(6, "0")[:6]))
    except ValueError:
        return None
    return local + utc_offset if sign == "-" else local - utc_offset


def parse_int32(value):
    """Parse a byte range bound as an int32, or None if empty. Raise ValueError if invalid."""
    if value is None or value == "":
        return None
    is_integer_text = type(value) is str and re.fullmatch(
        "[+-]?[0-9]+", value.strip(WHITESPACE)
    )
    if (
        not (is_integer_text or type(value) in (int, float))
        or not -(2**31) <= int(value) < 2**31
    ):
        raise ValueError(value)
    return int(value)


def parse_ipv4(text):
    try:
        return int(ipaddress.IPv4Address(text)) if isinstance(text, str) else None
    except ValueError:
        return None


def snake(key):
    result = ""
    for i, char in enumerate(key):
        if "A" <= char <= "Z":
            prev_char = key[i - 1 : i]
            next_char = key[i + 1 : i + 2]
            if (
                "a" <= prev_char <= "z"
                or "0" <= prev_char <= "9"
                or (i and "a" <= next_char <= "z")
            ):
                result += "_"
            char = char.lower()
        result += char
    return result


def parse_csv_rows(body):
    rows, row, pos = [], [], 0
    cell_pattern = re.compile(r'(?:"((?:[^"]|"")*)"|(?!")([^,\r\n]*))(,|\r?\n|\Z)')
    while pos < len(body) or row:
        match = cell_pattern.match(body, pos)
        if not match:
            raise ValueError("broken quotes")
        quoted, unquoted, delimiter = match.groups()
        if row or quoted is not None or unquoted or delimiter == ",":
            row.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if delimiter != "," and row:
            rows.append(row)
            row = []
        pos = match.end()
    return rows


def parse(file_format, body):
    """Return a file's keys and its records as lists of (key, value) pairs.

    Raise ValueError if the file is malformed.
    """
    if file_format == "csv":
        header, *rows = parse_csv_rows(body) or [[]]
        padded = [row + [None] * (len(header) - len(row)) for row in rows]
        return set(header), [
            list(zip(header + [None] * len(row), row)) for row in padded
        ]

    def reject_constant(name):
        raise ValueError(name)

    if file_format == "json":
        objects = json.loads(body, parse_constant=reject_constant)
    elif file_format == "json-line":
        lines = body.removesuffix("\n").split("\n") if body else []
        objects = [json.loads(line, parse_constant=reject_constant) for line in lines]
    else:
        raise ValueError(file_format)
    if type(objects) is not list or any(type(item) is not dict for item in objects):
        raise ValueError("no array of objects")
    return {key for item in objects for key in item}, [
        list(item.items()) for item in objects
    ]


def find_syntax_errors(file_format, body):
    """Return a malformed file's syntax errors as (position, field, reason) tuples."""

    def get_json_type(text):
        try:
            return type(json.loads(text, parse_constant=int))
        except ValueError:
            return None

    if file_format == "json-line":
        json_types = list(map(get_json_type, body.removesuffix("\n").split("\n")))
    elif file_format == "json" and get_json_type(body) is list:
        json_types = list(map(type, json.loads(body)))
    else:
        reasons = {
            "csv": "bad_csv",
            "json": "not_array" if get_json_type(body) else "bad_json",
        }
        return [(0, "", reasons.get(file_format, "unknown_format"))]
    invalid = [
        (pos, json_type)
        for pos, json_type in enumerate(json_types, 1)
        if json_type is not dict
    ]
    return [
        (pos, "", "not_object" if json_type else "bad_json")
        for pos, json_type in invalid
    ]


class ParsedUploads:
    """Uploads loaded from a folder of tables, then parsed, validated and converted to events."""

    def __init__(self, folder):
        def read_table(name):
            return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

        self.sources = {
            source["source_id"]: source for source in read_table("log_sources")
        }
        self.rules = sorted(read_table("agent_rules"), key=lambda rule: rule["rule_no"])
        bounds = [
            (parse_ipv4(r["range_start"]), parse_ipv4(r["range_end"]))
            for r in read_table("datacenter_ranges")
        ]
        self.ranges = [pair for pair in bounds if None not in pair]
        self.files = [
            self._judge(SimpleNamespace(**upload))
            for upload in read_table("log_uploads")
        ]

    def field(self, source_id, key):
        name = next(
            (field for field, keys in ALIASES.items() if snake(key) in keys), snake(key)
        )
        for mapping in self.sources.get(source_id, {}).get("mappings") or []:
            if None not in mapping.values() and snake(mapping["raw_key"]) == snake(key):
                name = mapping["target_field"]
        return name if name in FIELDS else None

    def label(self, agent):
        """Return the player label for a user agent, or None for a bot."""
        blank_agent_rule = {"user_agents": [f"^[{WHITESPACE}]*$"], "bot": True}
        for rule in [
            *self.rules[:1],
            blank_agent_rule,
            *self.rules[1:],
            {"user_agents": [""]},
        ]:
            if any(
                p is not None and re.search(p, agent, re.ASCII)
                for p in rule["user_agents"]
            ):
                app, device, os_name = (
                    rule.get(k) or "Unknown" for k in ("app", "device", "os")
                )
                if rule.get("bot"):
                    return None
                return f"{device}.{os_name}" if app == "Unknown" else app

    def downloads(self, files, offset=0):
        """Map each download's (IP, agent, episode, window start date) to its first request time."""
        groups = defaultdict(list)
        for file in files:
            for (
                address,
                agent,
                method,
                timestamp,
                episode,
                start,
                end,
            ) in file.events.values():
                is_audio_range = None not in (start, end) and start != end and end != 1
                is_audio = method.lower() == "get" and (
                    is_audio_range or not (start or end)
                )
                day = (instant(timestamp) - timedelta(seconds=offset)).date()
                groups[address, agent, episode, day].append(
                    (instant(timestamp), is_audio)
                )
        return {
            key: min(requests)[0]
            for key, requests in groups.items()
            if any(is_audio for _, is_audio in requests)
            and self.label(key[1]) is not None
        }

    def by_source(self):
        files = defaultdict(list)
        for file in self.files:
            files[file.source_id].append(file)
        return files

    def _judge(self, file):
        file.keys, file.events, file.verdict = (
            set(),
            {},
            ("malformed", None, None, None),
        )
        try:
            file.keys, records = parse(file.file_format, file.body)
        except ValueError:
            file.faults = find_syntax_errors(file.file_format, file.body)
            return file
        file.faults = []
        fields = {key: self.field(file.source_id, key) for key in file.keys} | {
            None: "surplus"
        }
        datacenter_count, invalid_positions = 0, []
        for pos, pairs in enumerate(records, 1):
            record = {}
            for key, value in pairs:
                existing = record.setdefault(fields[key], value)
                if existing in (None, "") and value not in (None, ""):
                    record[fields[key]] = value
            address = parse_ipv4(record.get("ip"))
            if address is not None and any(
                low <= address <= high for low, high in self.ranges
            ):
                datacenter_count += 1
                continue
            try:
                file.events[pos] = _parse_event(record)
            except (KeyError, ValueError):
                invalid_positions.append(pos)
                file.faults += [(pos, *error) for error in _find_field_errors(record)]
        status = "invalid" if invalid_positions else "accepted"
        file.verdict = (
            status,
            len(records),
            datacenter_count,
            min(invalid_positions, default=None),
        )
        if invalid_positions:
            file.events = {}
        return file


def _parse_event(record):
    address = record["ip"] if "ip" in record else record["encoded_ip"]
    text_values = [record[name] for name in TEXT_FIELDS]
    timestamp = instant(record["timestamp"])
    if (
        "surplus" in record
        or not (timestamp and address)
        or {*map(type, [address, *text_values])} != {str}
    ):
        raise ValueError(record)
    if "ip" in record:
        address = hashlib.md5(f"{address}|salt".encode()).hexdigest()
    agent, method, episode = (text.strip(WHITESPACE) for text in text_values)
    start, end = (parse_int32(record[name]) for name in RANGE_FIELDS)
    return address, agent, method, timestamp.isoformat() + "+00:00", episode, start, end


def _find_field_errors(record):
    """Yield (field, reason) errors by testing each field in an otherwise valid record."""
    valid_record = {
        "ip": "a",
        "timestamp": "2024-02-05 00:00:00",
        **dict.fromkeys(TEXT_FIELDS + RANGE_FIELDS, ""),
    }
    for field in valid_record:
        names = {field, "encoded_ip"} if field == "ip" else {field}
        overrides = {name: value for name, value in record.items() if name in names}
        try:
            _parse_event(
                {name: value for name, value in valid_record.items() if name != field}
                | overrides
            )
        except (KeyError, ValueError):
            yield field, "bad_value" if overrides else "missing"
    if "surplus" in record:
        yield "", "extra_cells"


load_uploads = cache(ParsedUploads)
