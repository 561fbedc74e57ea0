from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from citelake.session import build_session
from citelake.sources.scratch import materialize
from citelake.sources.warehouse import Warehouse
from tests.support.builders import FeedPublisher, write_data_folder
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.worked_tables import build_example_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The jobs are so small that the JVM's optimizing compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("citelake-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A generated data directory with a few hundred articles."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the generated data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small data directory in which nearly every row is an edge case."""
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory of a few example rows with hand-computed expected results."""
    return write_data_folder(
        tmp_path_factory.mktemp("worked"), **build_example_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory of empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request: pytest.FixtureRequest, folder: str) -> str:
    """The data directory for a test decorated with ``parametrize_queries``."""
    return request.getfixturevalue(folder)


@pytest.fixture(scope="session")
def query_outcomes(
    request: pytest.FixtureRequest, spark: SparkSession
) -> dict[tuple, Future]:
    """Run the queries of all selected tests concurrently, since each leaves most cores idle on such small data.

    All queries finish before the fixture returns, so other tests' monkeypatches cannot affect them.
    """

    def run(query: Callable, data_dir: str) -> DataFrame:
        return materialize(query(spark, data_dir))

    test_params = (
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    )
    cases = dict.fromkeys((params["query"], params["folder"]) for params in test_params)
    cases = [
        (query, folder)
        for query, folder in cases
        if folder != "sample_dir" or "TEST_DATA_DIR" in os.environ
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (query, folder): pool.submit(run, query, request.getfixturevalue(folder))
            for query, folder in cases
        }


@pytest.fixture
def result(
    query_outcomes: dict[tuple, Future], query: Callable, folder: str, data_dir: str
) -> DataFrame:
    """The query result for a test decorated with ``parametrize_queries``."""
    return query_outcomes[query, folder].result()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def publisher(tmp_path: Path) -> FeedPublisher:
    return FeedPublisher(tmp_path / "publisher")
