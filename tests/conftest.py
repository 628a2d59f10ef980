import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from podtally.operators.datacenters import DatacenterList
from podtally.operators.players import RuleList
from podtally.session import get_local_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import RANGES, RULES, create_df

# Disable Hypothesis timing checks: Spark's background threads make per-example timing unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_local_session(checkpoints=str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def rules(spark):
    return RuleList(create_df(spark, "agent_rules", RULES))


@pytest.fixture(scope="session")
def datacenters(spark):
    return DatacenterList(create_df(spark, "datacenter_ranges", RANGES))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
