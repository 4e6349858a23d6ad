import os

import pytest

from tests.builders import setting
from waitlake.operators.skew import HOT_GROUP_ROWS
from waitlake.session import build_session
from waitlake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    settings["spark.driver.memory"] = "4g"
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def every_group_is_hot(spark):
    """Force hot-key plans even for small groups, and disable AQE coalescing so they span several tasks."""
    with setting(
        spark,
        {HOT_GROUP_ROWS: "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield
