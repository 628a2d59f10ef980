"""Tests for folders of log files of any name and size. All logs, IPs and salts are synthetic."""

import bz2
import gzip
import io
import json
from pathlib import Path
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from podtally.errors import PodtallyError
from podtally.functions import log_syntax
from podtally.functions.log_syntax import ParseFailure, read_records
from podtally.jobs.prepare import prepare_logs
from podtally.operators.uploads import list_faults, screen_uploads
from podtally.sources.log_files import split_log_files, list_log_files
from tests.support import rows

RECORD = {
    "ip": "1.2.3.4",
    "userAgent": "Tuner/1",
    "method": "GET",
    "timestamp": "2024-02-05T10:00:00Z",
    "episode_id": "one.mp3",
    "byte_range_start": 0,
    "byte_range_end": 9,
}
HEADER, LINE = (
    ",".join(map(str, fields)) + "\n" for fields in (RECORD, RECORD.values())
)
BOM = "﻿"


def make_json_lines(*overrides):
    records = (
        {k: v for k, v in (RECORD | override).items() if v is not ...}
        for override in overrides
    )
    return "".join(json.dumps(record) + "\n" for record in records)


def write_log_folder(tmp_path, files):
    for name, content in files.items():
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(tmp_path / "logs")


def index_by_file_name(manifest_df, *columns):
    entries = manifest_df.selectExpr(
        "substring_index(file_name, '/logs/', -1)", *columns
    ).collect()
    return {name: tuple(values) for name, *values in entries}


def test_manifest_reports_status_for_every_file(spark, datacenters, tmp_path, out):
    cases = {
        "empty.json": ("", "malformed", 0),
        "empty.csv": ("", "accepted", 0),
        "_host.csv": (HEADER + LINE, "accepted", 1),
        ".hidden/a b%20c[1].ndjson": (make_json_lines({}), "accepted", 1),
        "UP.CSV": (HEADER + LINE, "accepted", 1),
        "7/deep/marked.csv": (BOM + HEADER + LINE, "accepted", 1),
        "7/marked.json": (BOM + json.dumps([RECORD]), "accepted", 1),
        "packed.csv.BZ2": (bz2.compress((BOM + HEADER + LINE).encode()), "accepted", 1),
        "cut.csv.gz": (
            gzip.compress((HEADER + LINE * 9).encode())[:-12],
            "malformed",
            0,
        ),
        "plain.jsonl.gz": (make_json_lines({}), "malformed", 0),
        "latin.csv": (
            (HEADER + LINE.replace("one", "é")).encode("latin-1"),
            "malformed",
            0,
        ),
        "_SUCCESS": ("", "malformed", 0),
    }
    log_dir = write_log_folder(
        tmp_path, {name: case[0] for name, case in cases.items()}
    )
    prepared = prepare_logs(spark, log_dir, out, datacenters, with_manifest=True)
    assert index_by_file_name(
        prepared.manifest, "status", "events", "file_bytes", "source_id"
    ) == {
        name: (*case[1:], Path(log_dir, name).stat().st_size, 7 * name.startswith("7/"))
        for name, case in cases.items()
    }
    assert prepared.events.count() == 6
    assert all(row.problem for row in prepared.refused.collect())
    with pytest.raises(PodtallyError, match="nothing at"):
        prepare_logs(spark, f"{log_dir}/absent", out, datacenters)


@pytest.mark.parametrize("by_record", [False, True])
def test_resolves_keys_per_record_without_leaking_ips(
    spark, datacenters, tmp_path, out, by_record
):
    files = {
        "unclosed.csv": HEADER + LINE + LINE.replace("Tuner", '"Tuner') + LINE * 100,
        "shifted.csv": HEADER + LINE + "x," + LINE,
        "mixed.jsonl": make_json_lines(
            {"byte_range_end": 9.7},
            {"byte_range_end": "12", "userAgent": ..., "UserAgent": "Wave/1"},
            {"ip": ..., "encoded_ip": "hash"},
        ),
    }
    log_dir = write_log_folder(tmp_path, files)
    prepared = prepare_logs(
        spark, log_dir, out, datacenters, by_record=by_record, with_manifest=True
    )
    assert index_by_file_name(prepared.manifest, "status", "events", "problem") == {
        "unclosed.csv": ("malformed", 0, "Lines 3 to 103: a quote is never closed."),
        "shifted.csv": ("invalid", int(by_record), None),
        "mixed.jsonl": ("accepted", 3, None),
    }
    outputs = [prepared.events, prepared.refused, prepared.manifest] + [
        prepared.faults
    ] * by_record
    assert "1.2.3.4" not in repr(list(map(rows, outputs)))


@pytest.mark.parametrize("part_bytes", [2, 150, len(make_json_lines({})), 1_000])
def test_file_splitting_does_not_change_results(
    spark, datacenters, tmp_path, part_bytes
):
    overrides = [{"episode_id": f"{n:07}"} for n in range(12)]
    files = {
        "good.jsonl": make_json_lines(*overrides),
        "marked.jsonl": BOM
        + make_json_lines(*overrides).replace("\n", "\r\n").rstrip(),
        "invalid.jsonl": make_json_lines(*overrides, {"timestamp": "never"}, {}),
        "malformed.jsonl": make_json_lines({"ip": ""}, *overrides) + "\n[]",
    }
    log_files = list_log_files(spark, write_log_folder(tmp_path, files))

    def validate_and_collect(uploads_df):
        with screen_uploads(uploads_df, None, datacenters, None) as screened:
            assert screened.events().select("encoded_ip").distinct().count() == 2
            outputs = screened.verdicts, screened.events().drop("encoded_ip")
            return [*map(rows, outputs), rows(list_faults(screened.records))]

    expected = validate_and_collect(split_log_files(log_files))
    assert [len(output) for output in expected] == [4, 24, 3]
    assert validate_and_collect(split_log_files(log_files, part_bytes)) == expected


def test_large_files_are_validated_like_small_files(spark, datacenters, tmp_path, out):
    num_records, padding = 1_400, "x" * 100_000
    line = make_json_lines({"padding": padding})
    files = {
        "large.jsonl": line * num_records,
        "large.json.gz": gzip.compress(
            f"[{','.join([line.strip()] * num_records)}]".encode(), 1
        ),
        "large.csv": "padding,"
        + HEADER
        + f"{padding},{LINE}" * (num_records - 1)
        + LINE,
    }
    assert len(files["large.csv"]) > 128 * 1024**2
    log_dir = write_log_folder(tmp_path, files)
    prepared = prepare_logs(
        spark, log_dir, out, datacenters, salt="pepper", with_manifest=True
    )
    assert index_by_file_name(
        prepared.manifest, "status", "records", "first_invalid", "events"
    ) == {
        "large.jsonl": ("accepted", num_records, None, num_records),
        "large.json.gz": ("accepted", num_records, None, num_records),
        "large.csv": ("invalid", num_records, num_records, 0),
    }
    assert prepared.events.distinct().count() == 1


JSON_FRAGMENTS = [
    *'[]{},:" \n',
    '{"a":',
    '"é\\u00e9\\""',
    "-12.5e+3",
    "true",
    "null",
    "NaN",
    "{}",
    "},",
]


@given(
    st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=14),
    st.booleans(),
    st.integers(1, 9),
)
def test_json_array_parsing_is_independent_of_buffer_size(
    fragments, add_brackets, buffer_chars
):
    text = ("[%s]" if add_brackets else "%s") % "".join(fragments)
    with patch.object(log_syntax, "_READ_CHARS", buffer_chars):
        parsed = list(read_records("json", io.BytesIO(text.encode())))
    actual = [
        item.reason if isinstance(item, ParseFailure) else set(item.keys)
        for item in parsed
    ]
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        assert (parsed[-1].position, actual[-1]) == (0, "bad_json")
        return
    if isinstance(value, list):
        assert actual == [
            set(item) if isinstance(item, dict) else "not_object" for item in value
        ]
    else:
        assert actual == ["not_array"]
