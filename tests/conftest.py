import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from musterbook.session import build_session
from tests.landing import Landing
from tests.messy import write_messy_landing
from tests.settings import changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Use all cores and retry a failed task once, to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time to expose unintended timestamp conversions.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """The root of the sample landing folders, one per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """A small landing folder of edge-case rows."""
    return write_messy_landing(tmp_path_factory.mktemp("messy"), seed=7)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """A landing folder with empty tables."""
    return Landing().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def landings(sample, messy, empty) -> dict[str, str]:
    return {"sample": sample, "messy": messy, "empty": empty}


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))
