import os
from pathlib import Path

import pytest

from tallybin.session import start_session
from tests.awkward import write_edge_case_tables
from tests.support import CachedJobRunner, DuckDbTables, make_large_data_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = start_session("tallybin tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    return make_large_data_session(spark)


def _get_sample_data_dir(scale: str) -> str:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return str(Path(folder, scale))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sql(data_dir) -> DuckDbTables:
    return DuckDbTables(data_dir)


@pytest.fixture(scope="session")
def runs(spark, data_dir, tmp_path_factory):
    with CachedJobRunner(spark, data_dir, tmp_path_factory.mktemp("jobs")) as runner:
        yield runner


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tiny_dir, folder)
    return str(folder)


@pytest.fixture(scope="session")
def awkward_sql(awkward_dir) -> DuckDbTables:
    return DuckDbTables(awkward_dir)


@pytest.fixture(scope="session")
def awkward_runs(large_spark, awkward_dir, tmp_path_factory):
    with CachedJobRunner(
        large_spark, awkward_dir, tmp_path_factory.mktemp("awkward_jobs")
    ) as runner:
        yield runner


def _get_runner_fixtures(test) -> set[str]:
    return {"runs", "awkward_runs"} & set(test.fixturenames)


def pytest_collection_modifyitems(items) -> None:
    """Run end-to-end job tests last, so that their jobs can run in the background during the unit tests."""
    items.sort(key=lambda test: bool(_get_runner_fixtures(test)))


@pytest.fixture(scope="session", autouse=True)
def start_selected_jobs(request) -> None:
    for test in request.session.items:
        if "job" in test.fixturenames:
            for fixture_name in _get_runner_fixtures(test):
                request.getfixturevalue(fixture_name).start(
                    [test.callspec.params["job"]]
                )
        elif jobs := getattr(test.cls, "JOBS", None):
            request.getfixturevalue("runs").start(jobs)
