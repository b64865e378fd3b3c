"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import Warehouse
from yardlight.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Spark's Python workers must be able to import the library even if it is not installed.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        [str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH", "")]
    )
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Limit JIT optimisation: on tables this small, the compilation overhead outweighs the speedup.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """Return the directory containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Create a warehouse of small edge-case tables with ties, nulls, duplicates and boundary values."""
    return write_edge_case_tables(Warehouse(tmp_path_factory.mktemp("awkward")), seed=1)


@pytest.fixture
def warehouse(tmp_path):
    """Create a warehouse in which all source tables exist and are empty."""
    return Warehouse(tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    """Return a directory path for a job's output tables."""
    return str(tmp_path / "output")


@pytest.fixture
def database(spark, tmp_path):
    """Create an empty ``freight`` database in the session catalog and yield its source identifier."""
    spark.sql(f"CREATE DATABASE freight LOCATION '{tmp_path}/freight'")
    yield "catalog:freight"
    spark.sql("DROP DATABASE freight CASCADE")
