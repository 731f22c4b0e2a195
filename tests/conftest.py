import os
from pathlib import Path

import pytest

from ordermill.session import build_session, settings
from ordermill.sources.scratch import CHECKPOINT_SETTING
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        # A time zone with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("ordermill-tests", local_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder that holds the sample shop dataset at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def larger_shop(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("messy"), **shops.make_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tidy_shop(tmp_path) -> str:
    return shops.write_shop(tmp_path / "sources", **shops.make_clean_tables())


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so that small inputs behave like large ones."""
    cluster_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, cluster_conf):
        yield
