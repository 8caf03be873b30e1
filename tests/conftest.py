"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from pilotlight.plans.replay import Replay
from pilotlight.session import build_session, session_settings
from tests.odd_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone. This zone has a DST change in the data.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the recorded tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def recorded(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["recorded", "odd"])
def data_dir(request, recorded, tmp_path_factory):
    """Return the data directory, parametrized over recorded and small edge-case tables."""
    return (
        recorded
        if request.param == "recorded"
        else write_tables(tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture
def replay(spark):
    return Replay(spark)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, spark):
    """Yield the Spark session, parametrized with ANSI mode enabled and disabled."""
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark
