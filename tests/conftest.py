from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from callsieve.plans.run import Workspace
from callsieve.session import build_session
from callsieve.sources.formats import FileFormat
from callsieve.sources.schemas import INPUT_TABLES
from tests.awkward import make_edge_case_tables
from tests.builders import CLUSTER_LIKE_CONF, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset with about 800 subscribers."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a dataset ten times the size of ``sample_dir``, large enough to test model quality."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_TABLES}
    )


@pytest.fixture
def workspace(tmp_path) -> Workspace:
    return Workspace(str(tmp_path / "workspace"))


@pytest.fixture
def cluster_like(spark) -> Iterator[None]:
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of each table written during the test."""
    plans, original_write = [], FileFormat.write

    def explain_and_write(self, df, *args):
        df.explain()
        plans.append(capsys.readouterr().out)
        original_write(self, df, *args)

    monkeypatch.setattr(FileFormat, "write", explain_and_write)
    return plans
