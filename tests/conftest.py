"""Shared fixtures for the Spark session, test datasets and concurrent test execution."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_data import make_edge_case_tables, write_tables

MAX_CONCURRENT_CASES = 6
RESULT_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with midnight DST gaps, to expose time zone bugs."""
    base_dir = tmp_path_factory.mktemp("spark")
    # Test queries are too short to benefit from the optimizing JIT compiler.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", java_options)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to directories: each scale factor, ``odd`` (edge cases) and ``empty``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    generated_dir = tmp_path_factory.mktemp("data")
    return {
        scale: str(samples_dir / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")
    } | {
        "odd": write_tables(generated_dir / "odd", **make_edge_case_tables()),
        "empty": write_tables(generated_dir / "empty"),
    }


@pytest.fixture(scope="module")
def side_by_side(request, spark, data_dirs, tmp_path_factory):
    """Run a module's independent tests concurrently, since one small query leaves most cores idle.

    A test qualifies if it takes only parametrized values, ``spark``, ``data_dirs`` and
    ``tmp_path``. Each gets its own session and temporary directory, and results are reported in
    the normal test order.
    """
    factories = {
        "spark": spark.newSession,
        "data_dirs": data_dirs.copy,
        "tmp_path": lambda: tmp_path_factory.mktemp("case"),
    }
    with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
        for case in (
            item for item in request.session.items if item.module is request.module
        ):
            params = {
                name: case.callspec.params[name]
                for mark in case.iter_markers("parametrize")
                for name in mark.args[0].split(", ")
            }
            fixture_names = (
                inspect.signature(case.function).parameters.keys() - params.keys()
            )
            if fixture_names <= factories.keys():
                fixtures = {name: factories[name]() for name in fixture_names}
                case.stash[RESULT_FUTURE_KEY] = pool.submit(
                    case.function, **params, **fixtures
                )


def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    """Report the outcome of a test that ``side_by_side`` has run; leave the others to pytest."""
    if RESULT_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[RESULT_FUTURE_KEY].result()
    return True
