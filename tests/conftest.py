import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from coldtrail.session import DEFAULT_SETTINGS
from coldtrail.storage.location import Location
from tests.odd_rows import add_edge_case_rows
from tests.support import DuckDbReference, read_archive, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = DEFAULT_SETTINGS | {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        # A zone far from UTC with DST transitions at midnight exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "4g",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_archive(data_root, tmp_path_factory):
    """Write a copy of the smallest sample archive with edge-case rows added."""
    return write_archive(
        tmp_path_factory.mktemp("archive"),
        **add_edge_case_rows(read_archive(data_root / "sf0.001"))
    )


@pytest.fixture(scope="session")
def odd_twin(odd_archive):
    return DuckDbReference(odd_archive)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written during a test, since their plans aren't visible in a query's result."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    return written_dfs


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate lookup tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def no_coalescing(spark):
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
