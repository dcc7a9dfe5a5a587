"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import session_builder
from tallyhouse.sources.parquet import write_parquet
from tests.awkward import EDGE_CASE_ROWS, to_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = session_builder("tallyhouse-tests").master("local[*]")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # This zone's March DST transition exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = builder.config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[list, str], DataFrame]:
    """Return a factory that builds a DataFrame from rows and a DDL schema."""
    return lambda rows, schema: spark.createDataFrame(
        to_arrow_table(rows, schema), schema
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Create a directory of small edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a directory of empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(EDGE_CASE_ROWS, [])
    )


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


class SimulatedCrash(Exception):
    """Raised to simulate process termination."""


@pytest.fixture
def stop_at_write(monkeypatch) -> Callable:
    """Simulate a crash on the n-th stored table write inside `with stop_at_write(n)`.

    The data files remain on disk. The `_SUCCESS` marker is removed unless `finished` is set.
    """

    @contextmanager
    def inject_crash(n: int, finished: bool = False):
        write_counter = count(1)

        def patched_write(df, path, partition_by=()):
            write_parquet(df, path, partition_by)
            if next(write_counter) == n:
                if not finished:
                    Path(path, "_SUCCESS").unlink()
                raise SimulatedCrash("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr("tallyhouse.sources.stored.write_parquet", patched_write)
            yield

    return inject_crash
