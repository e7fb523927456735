import os

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests.awkward_data import write_data_folder
from windrow.runtime import build_session

# Every example runs Spark jobs, so use a few examples with many rows each and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with a half-hour offset and DST, as results must be time zone independent."""
    session = build_session(
        "windrow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), size=900)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), size=0)
