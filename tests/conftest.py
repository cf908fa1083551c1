"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from starmill.session import build_session
from starmill.storage.locations import Location
from tests.awkward_data import generate_edge_case_tables
from tests.support import planned_as_if_large, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so test with one that observes daylight saving.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def as_if_large(spark):
    with planned_as_if_large(spark):
        yield


@pytest.fixture
def stop_after():
    """Return a context manager that simulates a job crash after the given number of successful table commits."""

    @contextmanager
    def inject_commit_failure(allowed_commits):
        original_create_text = Location.create_text
        attempts = count()

        def failing_create_text(location, text):
            if next(attempts) >= allowed_commits:
                raise OSError("made-up stop")
            original_create_text(location, text)

        with patch.object(Location, "create_text", failing_create_text), pytest.raises(
            Exception, match="made-up stop"
        ):
            yield

    return inject_commit_failure
