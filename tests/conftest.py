import os
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from lotledger.session import build_session, configured
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables
from tests.yard import SAMPLE_TABLES

_OUTCOME_KEY = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    """Run a module's selected tests in parallel when they share the same ``concurrent`` mark.

    A job on small tables uses at most one core. Each test still reports its own outcome.
    """
    if not (mark := pyfuncitem.get_closest_marker("concurrent")):
        return None
    if _OUTCOME_KEY not in pyfuncitem.stash:
        module_tests = (
            it for it in pyfuncitem.session.items if it.module is pyfuncitem.module
        )
        group = [
            it for it in module_tests if it.get_closest_marker("concurrent") == mark
        ]
        arguments = [
            _resolve_test_arguments(test, pyfuncitem._request) for test in group
        ]
        with ThreadPoolExecutor(min(os.cpu_count(), 6)) as pool:
            for test, kwargs in zip(group, arguments):
                test.stash[_OUTCOME_KEY] = pool.submit(test.function, **kwargs)
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


def _resolve_test_arguments(
    test: pytest.Function, request: pytest.FixtureRequest
) -> dict:
    """Build a test's kwargs from its parameters, isolated temp directories and shared fixtures."""
    tmp_dir = request.getfixturevalue("tmp_path_factory").mktemp("concurrent")
    kwargs = {"tmp_path": tmp_dir, "out_dir": str(tmp_dir / "out")}
    kwargs |= test.callspec.params if hasattr(test, "callspec") else {}
    names = signature(test.function).parameters
    return {
        name: kwargs[name] if name in kwargs else request.getfixturevalue(name)
        for name in names
    }


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dirs() -> dict[str, str]:
    """Return the sample data directories, keyed by size."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    scales = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}
    return {size: str(root / scale) for size, scale in scales.items()}


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def yard_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("yard"), **SAMPLE_TABLES)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small datasets still span several shuffle partitions."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to Parquet, including checkpoints."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return written_dfs
