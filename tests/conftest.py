import os
from pathlib import Path

import pytest

from ringlake.operators.ordered import SLICE_ROWS_CONF
from ringlake.session import build_session
from ringlake.sources.lake import Lake
from tests.support.awkward import generate_edge_case_tables
from tests.support.failures import allowing_stops
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny queries that finish before the optimizing JIT compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            # These two settings let restarted streams reuse the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            # Use Spark's default, since jobs must also be correct in externally created sessions.
            "spark.sql.unionOutputPartitioning": "true",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This zone has a DST gap on 2025-03-09, which exposes any job that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session that simulates large tables: joins shuffle, and keys with a few hundred rows count as skewed."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session", autouse=True)
def stoppable_jobs():
    with allowing_stops():
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def lake(spark, target):
    return Lake(spark, target)
