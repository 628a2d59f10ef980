"""Tests for download byte coverage against a set-based reference, across partition sizes."""

import random
from collections import defaultdict

import pytest

from podtally.reports.episodes import compute_audio_coverage
from tests.support import make_event, create_df, rows
from tests.workload import stages_run

CATALOG = [{"episode_id": "one.mp3", "file_bytes": 3_000, "duration_seconds": 600}]


def generate_requests():
    rng = random.Random(3)
    return [
        make_event(
            encoded_ip=f"home {min(n % 300, 250)}",
            byte_range_start=start,
            byte_range_end=start + 80,
        )
        for n in range(1_200)
        for start in [rng.randrange(-50, 3_100)]
    ]


@pytest.mark.parametrize("task_rows, least_tasks", [(40, 30), (200_000, 1)])
def test_task_count_scales_with_request_count(spark, rules, task_rows, least_tasks):
    requests = generate_requests()
    bytes_by_ip = defaultdict(set)
    for request in requests:
        start = request["byte_range_start"]
        end = request["byte_range_end"]
        bytes_by_ip[request["encoded_ip"]].update(
            range(max(start, 0), min(end + 1, 3_000))
        )
    sizes = list(map(len, bytes_by_ip.values()))
    events = create_df(spark, "request_events", requests)
    catalog = create_df(spark, "episode_catalog", CATALOG)
    coverage = compute_audio_coverage(events, rules, catalog, task_rows=task_rows)
    with stages_run(spark) as stages:
        assert rows(coverage) == [
            (
                "one.mp3",
                251,
                sum(size >= 300 for size in sizes),
                sizes.count(3_000),
                sum(sizes),
            )
        ]
    assert (
        max(stages, key=lambda stage: stage.shuffleReadRecords()).numTasks()
        >= least_tasks
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * len(requests)
