"""Test the log upload queries against a pure Python reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from podtally.operators.uploads import resolve_keys
from podtally.plans import analyses, counting, preparation, streams
from podtally.sources.tables import read_table
from tests.brute_force import snake, load_uploads
from tests.support import (
    DOWNLOAD_AVRO_FIELDS,
    EVENT_AVRO_FIELDS,
    assert_same_rows,
    read_avro_fields,
)


@pytest.fixture
def uploads(folder):
    return load_uploads(folder)


@pytest.fixture
def outputs(tmp_path, monkeypatch):
    """Redirect the queries' job output to a temporary directory and return its path."""
    for module in (counting, preparation):
        # The patch target must match the name under which the module imports scratch_path.
        monkeypatch.setattr(
            module, "scratch_path", lambda spark, name: f"{tmp_path}/{name}"
        )
    return tmp_path


@pytest.mark.parametrize(
    "file_format, query",
    [
        ("csv", preparation.prepare_csv_logs),
        ("json", preparation.prepare_json_logs),
        ("json-line", preparation.prepare_json_line_logs),
    ],
)
def test_prepared_events(spark, folder, uploads, outputs, file_format, query):
    expected = [
        (file.upload_id, *event)
        for file in uploads.files
        if file.file_format == file_format
        for event in file.events.values()
    ]
    assert len(expected) > 100
    assert_same_rows(query(spark, folder), expected)
    assert read_avro_fields(outputs / "prepared/events") == EVENT_AVRO_FIELDS


def test_upload_validation_results(spark, folder, uploads):
    expected = [(file.upload_id, *file.verdict) for file in uploads.files]
    assert {row[1] for row in expected} == {"accepted", "invalid", "malformed"}
    assert_same_rows(preparation.validate_log_uploads(spark, folder), expected)


def test_resolved_keys(spark, folder, uploads):
    counts = Counter(
        (file.source_id, key) for file in uploads.files for key in file.keys
    )
    expected = [
        (source_id, key, snake(key), uploads.field(source_id, key), file_count)
        for (source_id, key), file_count in counts.items()
    ]
    assert_same_rows(preparation.resolve_log_fields(spark, folder), expected)


def test_one_time_salt_hashes_are_stable_only_within_a_file_and_run(
    spark, folder, uploads, outputs
):
    expected = {
        (file.upload_id, record_number): event
        for file in uploads.files
        for record_number, event in file.events.items()
    }
    pre_encoded_upload_ids = {
        file.upload_id
        for file in uploads.files
        if all(uploads.field(file.source_id, key) != "ip" for key in file.keys)
    }
    inputs_by_hash = defaultdict(set)
    for run in range(2):
        events = preparation.prepare_with_one_time_salt(spark, folder).collect()
        assert sorted(row[:2] for row in events) == sorted(expected)
        for upload_id, record_number, encoded_ip, *other_fields in events:
            reference_ip, *expected_other_fields = expected[upload_id, record_number]
            assert other_fields == expected_other_fields
            if upload_id in pre_encoded_upload_ids:
                assert encoded_ip == reference_ip
            else:
                assert (
                    re.fullmatch("[0-9a-f]{32}", encoded_ip)
                    and encoded_ip != reference_ip
                )
                inputs_by_hash[encoded_ip].add((run, upload_id, reference_ip))
    assert {len(inputs) for inputs in inputs_by_hash.values()} == {1}
    assert len(set().union(*inputs_by_hash.values())) == len(inputs_by_hash)
    assert hashlib.md5(b"1.2.3.4").hexdigest() not in inputs_by_hash
    assert read_avro_fields(outputs / "prepared/events") == EVENT_AVRO_FIELDS


def test_reports_every_validation_error(spark, folder, uploads, outputs):
    expected = [
        (file.upload_id, record_number, field, file.source_id, reason)
        for file in uploads.files
        for record_number, field, reason in file.faults
    ]
    actual = preparation.explain_refused_uploads(spark, folder).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(
        row.message and not re.search(r"\d\.\d+\.\d", row.message) for row in actual
    )
    partitions = {
        path.name for path in (outputs / "explained/faults").glob("source_id=*")
    }
    assert partitions == {f"source_id={row.source_id}" for row in actual}


def test_suggested_mappings_match_configured_mappings(spark, sample_folder, outputs):
    uploads = load_uploads(sample_folder)
    keys = {(file.source_id, key) for file in uploads.files for key in file.keys}
    expected = [
        (*key, uploads.field(None, key[1]), uploads.field(*key)) for key in keys
    ]
    assert_same_rows(preparation.suggest_field_mappings(spark, sample_folder), expected)

    proposed_df = spark.read.parquet(f"{outputs}/proposed/mappings")
    resolved_df = resolve_keys(
        read_table(spark, sample_folder, "log_uploads"), proposed_df
    )
    assert_same_rows(
        resolved_df.drop("snake_key", "uploads"), [(*x[:2], x[3]) for x in expected]
    )


def test_combined_downloads(spark, folder, uploads, outputs):
    downloads_by_key = defaultdict(list)
    for source_id, files in uploads.by_source().items():
        for key, timestamp in uploads.downloads(files).items():
            downloads_by_key[key].append((timestamp, source_id))
    expected = []
    for (encoded_ip, agent, episode, _), records in downloads_by_key.items():
        timestamp, source_id = min(records)
        download_id = hashlib.md5(
            f"{encoded_ip}^{agent}^{episode}".encode()
        ).hexdigest()
        record = (
            download_id,
            encoded_ip,
            agent,
            timestamp.isoformat() + "+00:00",
            episode,
        )
        expected.append((*record, uploads.label(agent), source_id, len(records)))
    assert_same_rows(counting.combine_download_files(spark, folder), expected)
    assert (
        read_avro_fields(outputs / "hosts/sources/source_id=1") == DOWNLOAD_AVRO_FIELDS
    )


def test_ingestion_ledger_records_upload_outcomes(spark, folder, uploads):
    originals, expected = {}, []
    for file in sorted(
        uploads.files, key=lambda file: (file.received_at, file.upload_id)
    ):
        original = originals.setdefault(
            (file.source_id, file.file_format, file.body), file
        )
        if original is not file:
            expected.append((file.upload_id, "duplicate", original.upload_id, 0))
        else:
            outcome = "loaded" if file.verdict[0] == "accepted" else "refused"
            expected.append((file.upload_id, outcome, None, len(file.events)))
    assert_same_rows(preparation.ingest_new_uploads(spark, folder), expected)


def test_reports_by_source(spark, folder, uploads):
    counts = Counter()
    for source_id, files in uploads.by_source().items():
        offset = uploads.sources.get(source_id, {}).get("window_offset") or 0
        for (_, agent, episode, window), timestamp in uploads.downloads(
            files, offset
        ).items():
            counts[source_id, "count", "", None] += 1
            counts[source_id, "episodes", episode, None] += 1
            counts[source_id, "apps", uploads.label(agent), None] += 1
            counts[
                source_id,
                "hourly",
                timestamp.strftime("%Y-%m-%dT%H:00:00+00:00"),
                window,
            ] += 1
    expected = [(*key[:3], downloads) for key, downloads in counts.items()]
    assert_same_rows(counting.uploads_to_source_reports(spark, folder), expected)


def test_overlap_between_sources(spark, folder, uploads):
    sources = uploads.by_source()
    downloads = {
        source_id: set(uploads.downloads(files)) for source_id, files in sources.items()
    }
    expected = [
        (a, b, len(downloads[a] & downloads[b]), len(downloads[a]), len(downloads[b]))
        for a, b in combinations(sorted(downloads), 2)
        if downloads[a] & downloads[b]
    ]
    assert expected
    assert_same_rows(analyses.cross_source_overlap(spark, folder), expected)


def test_streaming_daily_downloads_per_episode(spark, folder, uploads):
    counts = Counter(
        (episode, day) for _, _, episode, day in uploads.downloads(uploads.files)
    )
    expected = [(*key, downloads) for key, downloads in counts.items()]
    assert_same_rows(streams.stream_uploads_to_episode_days(spark, folder), expected)
