import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from weirline.operators.ordered import MIN_SLICE_ROWS_SETTING
from weirline.session import build_session, default_settings
from weirline.streaming.job import JobFolders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(root / "shared"),
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("weirline-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, seed=7)
    return str(output_dir)


@pytest.fixture
def tiny_slices(spark):
    """Split each key into slices of a few rows so that small inputs cross many slice boundaries."""
    with default_settings(spark, {MIN_SLICE_ROWS_SETTING: "3"}):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def folders(tmp_path) -> JobFolders:
    return JobFolders.under(str(tmp_path / "job"))
