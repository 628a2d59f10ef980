"""Tests for the file-based batch jobs. All logs, IP addresses and salts are synthetic."""

import gzip
import hashlib
import json
import re
import shlex
from datetime import datetime, timezone
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest

from podtally.__main__ import SALT_ENV_VAR, main
from podtally.errors import InvalidInputError, MissingFieldError, PodtallyError
from podtally.functions.addresses import resolve_salt
from podtally.functions.text import CSV_ESCAPE_OPTIONS
from podtally.jobs import end_to_end, recover
from podtally.jobs.combine import combine_downloads
from podtally.jobs.count import count_downloads
from podtally.jobs.end_to_end import report_by_source, run_stages
from podtally.jobs.exchange import export_by_show, recount_export
from podtally.jobs.prepare import prepare_logs, prepare_rows
from podtally.operators.cleaning import anonymise, get_accepted_requests
from podtally.operators.fields import select_request_fields
from podtally.operators.joins import BROADCAST_LIMIT_SETTING
from podtally.session import temporary_settings
from podtally.sources.folders import Location
from podtally.sources.record_files import DOWNLOAD_FILES, EVENT_FILES, RECORD_FORMATS
from podtally.sources.report_files import read_reports, write_reports
from podtally.sources.tables import write_table
from tests.support import (
    DOWNLOAD_AVRO_FIELDS,
    EVENT_AVRO_FIELDS,
    RULES,
    SimulatedCrash,
    read_avro_fields,
    make_event,
    get_file_mtimes,
    create_df,
    rows,
    stopping_at,
)
from tests.workload import stages_run

HEADER = (
    "ipAddress,userAgent,method,startedAt,enclosureUrl,byteRangeStart,byteRangeEnd\n"
)
VALID_LINE = (
    '1.2.3.4," Tuner/1, ""x""\\ ",GET,2024-02-05T01:30:00.123456789+01:00,one.mp3,0,9\n'
)
DENYLISTED_LINE = "10.0.0.1,Tuner/1,GET,never,one.mp3,,\n"
INVALID_LINE = "1.2.3.5,Tuner/1,GET,never,one.mp3,12.5,\n"
RECORD = {
    "ipAddress": "1.2.3.4",
    "userAgent": ' Tuner/1, "x"\\ ',
    "method": "GET",
    "startedAt": "2024-02-05T01:30:00.123456789+01:00",
    "enclosureUrl": "one.mp3",
    "byteRangeStart": 0,
    "byteRangeEnd": 9.7,
    "city": "Nowhere",
}
MAPPINGS = {"startedAt": "timestamp"}
PREPARED_ROW = (
    hashlib.md5(b"1.2.3.4|pepper").hexdigest(),
    'Tuner/1, "x"\\',
    "GET",
    "2024-02-05T00:30:00.123456+00:00",
    "one.mp3",
    0,
    9,
)


def create_log_df(spark, tmp_path, *lines):
    path = tmp_path / "rows.csv"
    path.write_text(HEADER + "".join(lines))
    return spark.read.csv(str(path), header=True, **CSV_ESCAPE_OPTIONS)


@pytest.fixture
def log_folder(tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "good.csv").write_text(HEADER + VALID_LINE + DENYLISTED_LINE)
    (folder / "bad.csv").write_text(
        HEADER + VALID_LINE + DENYLISTED_LINE + INVALID_LINE
    )
    (folder / "array.json").write_text(json.dumps([RECORD], indent=1))
    (folder / "lines.jsonl.gz").write_bytes(gzip.compress(json.dumps(RECORD).encode()))
    (folder / "cut.json").write_text(json.dumps([RECORD])[:-9])
    return folder


def test_prepare_logs_loads_valid_files_and_rejects_invalid_files(
    spark, datacenters, log_folder, out
):
    logs_path = str(log_folder)
    prepared = prepare_logs(
        spark, logs_path, out, datacenters, mappings=MAPPINGS, salt="pepper"
    )
    assert rows(prepared.events) == [PREPARED_ROW] * 3
    assert read_avro_fields(f"{out}/events") == EVENT_AVRO_FIELDS
    rejected_files = prepared.refused.selectExpr(
        "substring_index(file_name, '/', -1)", "status", "first_invalid", "faults"
    )
    assert rows(rejected_files) == [
        ("bad.csv", "invalid", 3, "timestamp,byte_range_start"),
        ("cut.json", "malformed", None, None),
    ]


def test_unpaired_surrogate_is_replaced_without_error(spark, datacenters, out):
    body = json.dumps({**RECORD, "userAgent": "a\ud800"})
    upload = {"upload_id": 1, "source_id": 1, "file_format": "json-line", "body": body}
    uploads = create_df(spark, "log_uploads", [upload])
    events = prepare_logs(spark, uploads, out, datacenters, mappings=MAPPINGS).events
    assert events.first().user_agent == "a?"


def test_strict_mode_fails_on_invalid_input_without_writing(
    spark, datacenters, log_folder, tmp_path, out
):
    options = {"mappings": MAPPINGS, "strict": True}
    with pytest.raises(InvalidInputError, match="bad.csv"):
        prepare_logs(
            spark, f"{log_folder}/*.csv", out, datacenters, log_format="csv", **options
        )
    with pytest.raises(InvalidInputError, match="timestamp,byte_range_start"):
        prepare_rows(
            create_log_df(spark, tmp_path, VALID_LINE, INVALID_LINE),
            out,
            datacenters,
            **options,
        )
    assert not Path(out).exists()


@pytest.mark.parametrize(
    "name, log_format",
    [("good.csv", "csv"), ("array.json", "json"), ("lines.*", "json-line")],
)
def test_by_record_mode_reads_each_log_format(
    spark, datacenters, log_folder, out, name, log_format
):
    options = {
        "log_format": log_format,
        "mappings": MAPPINGS,
        "salt": "pepper",
        "by_record": True,
    }
    prepared = prepare_logs(
        spark, f"{log_folder}/{name}", out, datacenters, strict=True, **options
    )
    assert rows(prepared.events) == [PREPARED_ROW]


def test_row_counts_reconcile_and_rejected_rows_omit_raw_ip(
    spark, datacenters, tmp_path, out
):
    log_df = create_log_df(
        spark,
        tmp_path,
        VALID_LINE,
        VALID_LINE,
        VALID_LINE,
        DENYLISTED_LINE,
        DENYLISTED_LINE,
        INVALID_LINE,
    )
    prepared = prepare_rows(log_df, out, datacenters, mappings=MAPPINGS)
    assert (prepared.kept_rows, prepared.listed_rows, prepared.rejected_rows) == (
        3,
        2,
        1,
    )
    assert prepared.events.select("encoded_ip").distinct().count() == 1
    (rejected,) = prepared.rejected.collect()
    assert rejected.faults == "timestamp,byte_range_start" and "1.2.3.5" not in rejected
    with pytest.raises(MissingFieldError, match="timestamp"):
        prepare_rows(log_df, out, datacenters)


def test_prepare_rows_accepts_typed_columns_and_encoded_ips(spark, datacenters, out):
    row = {
        "encodedIp": "10.0.0.1",
        "user.agent": "Tuner/1",
        "Method": "",
        "HTTPMethod": "GET",
        "timestamp": datetime(2024, 2, 5, 7, tzinfo=timezone.utc),
        "episodeID": 17,
        "byte_range_start": -0.9,
        "byte_range_end": 5,
    }
    log_df = spark.createDataFrame(pa.Table.from_pylist([row]))
    events = prepare_rows(
        log_df, out, datacenters, mappings={"user.agent": "user_agent"}
    ).events
    assert rows(events) == [
        ("10.0.0.1", "Tuner/1", "GET", "2024-02-05T07:00:00+00:00", "17", 0, 5)
    ]


def test_salt_does_not_leak_into_query_plans(spark, datacenters, tmp_path, capsys):
    requests = get_accepted_requests(
        select_request_fields(create_log_df(spark, tmp_path, VALID_LINE), MAPPINGS),
        datacenters,
    )
    events = anonymise(requests, resolve_salt(spark, "pepper"))
    assert rows(events) == [PREPARED_ROW]
    events.explain("extended")
    events.explain("formatted")
    assert "pepper" not in capsys.readouterr().out


def test_reports_are_plain_files_overwritten_on_rerun(spark, rules, tmp_path, out):
    episodes = ["", " a ", "#b", 'c,"d"', "e\r\nf", "ü\\"]
    requests = [
        make_event(episode_id=episode, user_agent="Wave/1") for episode in episodes
    ]
    unparseable = [make_event("never"), make_event("never", user_agent="Crawler")]
    for name, batch in (("a", requests[:2]), ("b", requests[1:]), ("c", unparseable)):
        EVENT_FILES.write(
            create_df(spark, "request_events", batch), f"{tmp_path}/events-{name}"
        )

    result = count_downloads(spark, f"{tmp_path}/events-*/*.avro", out, rules)
    assert result.downloads.unreadable_events == 2
    assert read_avro_fields(f"{out}/downloads") == DOWNLOAD_AVRO_FIELDS
    assert {
        path.name: path.read_bytes().decode() for path in Path(out).glob("[a-z]*.*")
    } == {
        "count.txt": "6\n",
        "hourly.csv": "2024-02-05T10:00:00+00:00,6\n",
        "apps.csv": '"Wave, the ""Easy"" One",6\n',
        "episodes.csv": ' a ,1\n"c,""d""",1\n"e\r\nf",1\n#b,1\n,1\nü\\,1\n',
    }
    episode_lines = result.reports.filter("report = 'episodes'").collect()
    assert sorted(line.label for line in episode_lines) == episodes

    rerun_result = count_downloads(spark, f"{tmp_path}/events-c", out, rules)
    assert rows(rerun_result.reports) == rows(rerun_result.downloads.records) == []
    assert [path.read_text() for path in Path(out).glob("[a-z]*.*")] == [""] * 4
    assert not list(Path(out).glob("_*"))


def test_labels_round_trip_through_report_files(spark, out):
    chars = [
        "",
        "a",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "#",
        "\r",
        "\n",
        "\x00",
        "\x85",
        "\ufeff",
        "😀",
    ]
    labels = sorted(
        {"".join(parts) for parts in product(chars, repeat=3)} | {"x," * 100_000}
    )
    lines = [{"report": "episodes", "label": label, "downloads": 1} for label in labels]
    write_reports(spark.createDataFrame(pa.Table.from_pylist(lines)), out)
    assert sorted(line.label for line in read_reports(spark, out).collect()) == labels


def test_event_files_must_have_all_fields(spark, rules, tmp_path, out):
    create_df(spark, "request_events", [make_event()]).drop(
        "http_method"
    ).write.parquet(f"{tmp_path}/in")
    with pytest.raises(MissingFieldError, match="http_method"):
        count_downloads(spark, f"{tmp_path}/in", out, rules, events_format="parquet")


def test_unmanaged_files_are_not_overwritten(spark, datacenters, tmp_path, out):
    user_file = Path(out, "events", "notes.txt")
    user_file.parent.mkdir(parents=True)
    user_file.write_text("mine")
    with pytest.raises(PodtallyError, match="no earlier run wrote"):
        prepare_rows(
            create_log_df(spark, tmp_path, VALID_LINE),
            out,
            datacenters,
            mappings=MAPPINGS,
        )
    assert user_file.read_text() == "mine"


def test_reads_external_avro_with_space_in_record_name(spark, tmp_path):
    def encode_long(number):
        number, encoded = number << 1, b""
        while number > 127:
            number, encoded = number >> 7, encoded + bytes([number & 127 | 128])
        return encoded + bytes([number])

    def encode_string(value):
        return encode_long(len(value.encode())) + value.encode()

    fields = [
        {"name": name, "type": avro_type} for name, avro_type in EVENT_AVRO_FIELDS
    ]
    schema = json.dumps({"type": "record", "name": "Host Events", "fields": fields})
    record = (
        b"".join(map(encode_string, PREPARED_ROW[:5]))
        + encode_long(0)
        + encode_long(7)
        + encode_long(1)
    )
    sync = bytes(range(16))
    header = (
        b"Obj\x01"
        + encode_long(1)
        + encode_string("avro.schema")
        + encode_string(schema)
        + encode_long(0)
        + sync
    )
    path = tmp_path / "host.events"
    path.write_bytes(header + encode_long(1) + encode_long(len(record)) + record + sync)
    assert rows(EVENT_FILES.read(spark, str(path))) == [(*PREPARED_ROW[:5], 7, None)]


def test_resume_reuses_completed_event_files(spark, datacenters, rules, tmp_path, out):
    log_df = create_log_df(spark, tmp_path, VALID_LINE, INVALID_LINE)
    with pytest.raises(PodtallyError, match="no finished event files"):
        run_stages(spark, None, out, None, rules, stage="count")
    with stopping_at(end_to_end, "count_downloads"), pytest.raises(SimulatedCrash):
        run_stages(
            spark, log_df, out, datacenters, rules, mappings=MAPPINGS, resume=True
        )
    previous_mtimes = get_file_mtimes(f"{out}/events")

    result = run_stages(
        spark, log_df, out, datacenters, rules, mappings=MAPPINGS, resume=True
    )
    assert ("count", "", 1) in rows(result.reports)
    assert get_file_mtimes(f"{out}/events") == previous_mtimes


def test_rerun_overwrites_only_sources_in_input(spark, datacenters, rules, out):
    def run_report(bodies):
        uploads = [
            {
                "upload_id": source_id,
                "source_id": source_id,
                "file_format": "csv",
                "body": body,
            }
            for source_id, body in bodies.items()
        ]
        sources = [
            {"source_id": n, "mappings": list(MAPPINGS.items())} for n in (1, 2, 3)
        ]
        tables = create_df(spark, "log_uploads", uploads), create_df(
            spark, "log_sources", sources
        )
        lines = report_by_source(*tables, out, datacenters, rules)
        return rows(lines.filter("report = 'count'").select("source_id", "downloads"))

    two_episode_log = HEADER + VALID_LINE + VALID_LINE.replace("one.mp3", "two.mp3")
    assert run_report({1: two_episode_log, 2: two_episode_log, 3: two_episode_log}) == [
        (1, 2),
        (2, 2),
        (3, 2),
    ]
    assert run_report({1: HEADER + VALID_LINE, 2: HEADER + INVALID_LINE}) == [
        (1, 1),
        (3, 2),
    ]
    stored_downloads = DOWNLOAD_FILES.read(spark, f"{out}/sources/*/*.avro")
    assert stored_downloads.count() == 3
    assert rows(spark.read.parquet(f"{out}/refused").select("upload_id")) == [(2,)]


def test_export_is_partitioned_by_show(spark, out):
    requests = [
        make_event(episode_id=name) for name in ("a", "b", "b", "c", "unknown", "A")
    ]
    catalog = [
        {"episode_id": name, "show_id": show}
        for name, show in zip("abc", (1, 1, 2**40))
    ]
    exported = export_by_show(
        create_df(spark, "request_events", requests),
        create_df(spark, "episode_catalog", catalog),
        out,
    )
    assert exported.uncatalogued_events == 2
    assert rows(exported.events.groupBy("show_id").count()) == [(1, 3), (2**40, 1)]
    assert read_avro_fields(f"{out}/shows/show_id=1") == EVENT_AVRO_FIELDS


def test_export_splits_only_large_shows_into_multiple_files(spark, rules, out):
    requests = [
        make_event(episode_id=str(min(n % 50, 40)), encoded_ip=str(n))
        for n in range(1_000)
    ]
    events = create_df(spark, "request_events", requests).repartition(8)
    shows = [{"episode_id": str(show), "show_id": show} for show in range(41)]
    catalog = create_df(spark, "episode_catalog", shows)
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "4MB",
    }
    with temporary_settings(spark, small_partition_conf):
        export_by_show(events, catalog, out, file_events=25)
        with stages_run(spark) as stages:
            assert recount_export(
                out, events, catalog, out, rules
            ).differing_shows.isEmpty()
    *small_show_files, large_show_files = (
        len(list(Path(out, "shows", f"show_id={n}").iterdir())) for n in range(41)
    )
    assert set(small_show_files) == {1} and large_show_files > 1
    assert max(stage.numTasks() for stage in stages if stage.inputRecords()) < 41


def test_recount_detects_data_missing_from_export(spark, rules, out):
    requests = [
        make_event(episode_id=name, encoded_ip=ip)
        for name in "abcx"
        for ip in ("home", "work")
    ]
    catalog = [{"episode_id": name, "show_id": show} for show, name in enumerate("abc")]
    events = create_df(spark, "request_events", requests)
    catalog = create_df(spark, "episode_catalog", catalog)

    def get_differing_shows():
        return rows(
            recount_export(
                out, events, catalog, out, rules, offset=1_800
            ).differing_shows
        )

    assert get_differing_shows() == [(show, 4, 0, -2) for show in range(3)]
    export_by_show(create_df(spark, "request_events", requests[1:]), catalog, out)
    for path in Path(out, "shows", "show_id=2").glob("*.avro"):
        path.unlink()
    assert get_differing_shows() == [(0, 4, 1, -1), (2, 4, 0, -2)]


def test_recount_scans_export_once_and_host_events_twice(spark, rules, tmp_path, out):
    requests = [make_event(encoded_ip=str(n % 500)) for n in range(2_000)]
    events = write_table(
        create_df(spark, "request_events", requests), f"{tmp_path}/events"
    )
    catalog = create_df(
        spark, "episode_catalog", [{"episode_id": "one.mp3", "show_id": 1}]
    )
    export_by_show(events, catalog, out)
    with stages_run(spark) as stages:
        recount = recount_export(out, events, catalog, out, rules)
    assert rows(recount.lines.filter("report = 'count'")) == [
        (1, "count", "", 500, 500, 0)
    ]
    assert sum(stage.inputRecords() for stage in stages) // len(requests) == 3


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "100", "-1"])
def test_recount_classifies_agents_found_only_in_export(
    spark, rules, out, broadcast_bytes
):
    host_events = [make_event()] * 20 + [
        make_event(user_agent="Crawler/1"),
        make_event("never"),
    ]
    export_only_events = [
        make_event(user_agent=agent)
        for agent in ("Wave/1", "Nameless", "SneakBot", "", None)
    ]
    catalog = create_df(
        spark, "episode_catalog", [{"episode_id": "one.mp3", "show_id": 1}]
    )
    export_by_show(
        create_df(spark, "request_events", host_events + 2 * export_only_events),
        catalog,
        out,
    )
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_bytes}):
        recount = recount_export(
            out, create_df(spark, "request_events", host_events), catalog, out, rules
        )
    assert rows(recount.lines.filter("report = 'apps'").drop("show_id", "report")) == [
        ("Tuner", 1, 1, 0),
        ("Unknown.Unknown", 1, 0, 1),
        ('Wave, the "Easy" One', 1, 0, 1),
    ]


def test_recount_excludes_null_agents_from_both_sides(spark, rules, out):
    events = create_df(
        spark,
        "request_events",
        [make_event(encoded_ip=None), make_event(user_agent=None)],
    )
    catalog = create_df(
        spark, "episode_catalog", [{"episode_id": "one.mp3", "show_id": 1}]
    )
    export_with_nulls = events.drop("delivered_at").withColumnRenamed(
        "event_time", "timestamp"
    )
    export_with_nulls.write.save(f"{out}/shows/show_id=1", RECORD_FORMATS["avro"])
    lines = recount_export(out, events, catalog, out, rules).lines
    assert rows(lines.filter("report = 'count'")) == [(1, "count", "", 1, 1, 0)]


def test_combine_deduplicates_downloads_across_sources(spark, tmp_path, out):
    def write_downloads(name, *timestamps):
        records = [
            ("id", "home", "Tuner/1", f"2024-02-{ts}+00:00", "one.mp3", name)
            for ts in timestamps
        ]
        DOWNLOAD_FILES.write(
            spark.createDataFrame(records, DOWNLOAD_FILES.schema), f"{tmp_path}/{name}"
        )

    write_downloads("a", "05T10:00:00.500000", "06T09:00:00")
    write_downloads("b1", "05T10:00:00", "06T09:00:00", "07T00:00:00")
    write_downloads("b2", "07T00:00:00")
    combined = combine_downloads(
        spark, {1: f"{tmp_path}/a", 2**40: f"{tmp_path}/b*"}, out
    )
    assert rows(combined.select("event_time", "app", "source_id", "sources")) == [
        ("2024-02-05T10:00:00+00:00", "b1", 2**40, 2),
        ("2024-02-06T09:00:00+00:00", "a", 1, 2),
        ("2024-02-07T00:00:00+00:00", "b1", 2**40, 1),
    ]
    assert read_avro_fields(f"{out}/downloads") == DOWNLOAD_AVRO_FIELDS
    assert Path(out, "count.txt").read_text() == "3\n"
    combine_downloads(spark, {}, out)
    assert Path(out, "count.txt").read_text() == ""


@pytest.mark.parametrize(
    "owner, step, when",
    [
        (Location, "write_empty_file", lambda marker: marker.path.endswith("pending")),
        (recover, "write_table", lambda df, path: path.endswith("rejected")),
        (
            Location,
            "publish_as",
            lambda marker, target: target.path.endswith("applied"),
        ),
    ],
    ids=["before the journal", "before the quarantine", "before the end"],
)
def test_rejected_rows_are_recovered_exactly_once_after_crash(
    spark, datacenters, rules, tmp_path, out, owner, step, when
):
    epoch_line = VALID_LINE.replace(
        "2024-02-05T01:30:00.123456789+01:00", "1707093000.123456789"
    )
    log_df = create_log_df(
        spark,
        tmp_path,
        VALID_LINE,
        INVALID_LINE,
        epoch_line,
        *[epoch_line.replace("one.mp3", "two.mp3")] * 2,
    )
    options = {"mappings": MAPPINGS, "salt": "pepper"}
    assert prepare_rows(log_df, out, datacenters, **options).rejected_rows == 4
    with stopping_at(owner, step, when), pytest.raises(SimulatedCrash):
        recover.replay_rejected(spark, out, rules)
    replayed = recover.replay_rejected(spark, out, rules).select(
        "episode_id", "adds_download"
    )
    assert rows(replayed) == [
        ("one.mp3", False),
        *[("two.mp3", True)] * 2,
        (None, False),
    ]
    assert recover.replay_rejected(spark, out, rules).count() == 1

    single_pass = prepare_rows(
        log_df, f"{out}-at-once", datacenters, unix_times=True, **options
    )
    assert rows(EVENT_FILES.read(spark, f"{out}/events")) == rows(single_pass.events)
    assert rows(spark.read.parquet(f"{out}/rejected")) == rows(single_pass.rejected)
    assert read_avro_fields(f"{out}/events") == EVENT_AVRO_FIELDS


def test_readme_quick_start_runs_as_documented(spark, out, capsys, monkeypatch):
    root = Path(__file__).parents[1]
    monkeypatch.setenv(SALT_ENV_VAR, "pepper")
    readme = (root / "README.md").read_text()
    for command in re.findall(r"python -m podtally (.*examples/.*)", readme):
        resolved_command = command.replace(" examples/", f" {root}/examples/").replace(
            " out", f" {out}"
        )
        main(shlex.split(resolved_command))
    assert capsys.readouterr().out.splitlines() == [
        "Events: 8, files: 2, refused: 0",
        "Downloads: 4",
    ]
    assert (
        Path(out, "apps.csv").read_text()
        == "ExampleCast,2\nSampleFM,1\nphone.android,1\n"
    )


def test_cli_prepare_and_count(spark, log_folder, tmp_path, out, capsys, monkeypatch):
    (tmp_path / "ranges.csv").write_text("10.0.0.0,10.0.0.255,Cloud,\n")
    (tmp_path / "agents.json").write_text(json.dumps(RULES))
    monkeypatch.setenv(SALT_ENV_VAR, "pepper")
    options = ["--datacenters", f"{tmp_path}/ranges.csv", "-m", "startedAt:timestamp"]
    main(["prepare", f"{log_folder}/bad.csv", out, "--by-row", *options])
    main(["prepare", str(log_folder), out, *options])
    main(["count", f"{out}/events", out, "--agents", f"{tmp_path}/agents.json"])
    assert capsys.readouterr().out.splitlines() == [
        "Events: 1, files: 1, refused: 0",
        "Events: 3, files: 5, refused: 2",
        "Downloads: 1",
    ]


def test_cli_writes_predefined_query_result(spark, awkward_folder, out):
    main(["query", "download_total", awkward_folder, out])
    assert spark.read.parquet(f"{out}/download_total").first().downloads > 0
