"""Check each built-in query against its reference SQL and on empty tables."""

import pyarrow.parquet as pq
import pytest

from podtally.operators.joins import BROADCAST_LIMIT_SETTING
from podtally.plans.directory import discover_queries
from podtally.plans.statements import has_statement, load_statement
from tests.side_by_side import run_selected_queries
from tests.support import (
    ARROW_TYPES,
    create_arrow_table,
    assert_same_rows,
    connect_duckdb,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

ADVERSE_SESSION_CONFIG = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
}


def assert_matches_reference_sql(actual_rows, data_dir, query_name):
    reference = connect_duckdb(data_dir).sql(load_statement(query_name))
    expected_rows = reference.fetchall()
    assert expected_rows, "the tables do not exercise this query"
    assert_same_rows(actual_rows, expected_rows)
    assert list(actual_rows[0].asDict()) == reference.columns


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, tmp_path_factory):
        data_dir = tmp_path_factory.mktemp("empty")
        for table in ARROW_TYPES:
            pq.write_table(create_arrow_table(table, []), data_dir / f"{table}.parquet")
        return run_selected_queries(request, spark, QUERIES, str(data_dir))

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_runs(self, runs, name):
        expected_row_counts = {"load_agent_rules": 1, "window_offset_sensitivity": 24}
        assert len(runs[name].result()) == expected_row_counts.get(name, 0)
