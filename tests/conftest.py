import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from freguesia.session import build_session
from tests import awkward_rows
from tests.support import connect


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Increase the code cache because one JVM compiles generated code for thousands of queries.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST gaps at midnight to expose any dependence on local time.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def wide(spark) -> SparkSession:
    """Return a session with partition coalescing and automatic broadcast joins disabled to simulate large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(small, tmp_path_factory) -> str:
    """Return the path to a copy of the small dataset with handwritten edge cases added."""
    return awkward_rows.copy_with_edge_cases(small, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward_db(awkward) -> duckdb.DuckDBPyConnection:
    return connect(awkward)


@pytest.fixture(scope="session")
def medium_db(medium) -> duckdb.DuckDBPyConnection:
    return connect(medium)
