import contextlib
import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from counterfoil import settings
from counterfoil.jobs import all_jobs
from counterfoil.session import build_session, configured
from counterfoil.storage.tables import Warehouse
from tests.support.exports import make_edge_case_archives
from tests.support.feeds import make_edge_case_tables, write_tables
from tests.support.runs import JobRun
from tests.support.spark import TINY_LIMITS

MAX_CONCURRENT_JOBS = 3


def _get_run_param(item):
    return item.callspec.params.get("run") if hasattr(item, "callspec") else None


def pytest_collection_modifyitems(items):
    """Order end-to-end job tests last, so that their jobs run in the background during the other tests."""
    items.sort(key=lambda item: _get_run_param(item) is not None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Far from UTC and with daylight saving, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.ui.retainedJobs": "5000",
        "spark.ui.retainedStages": "100000",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -XX:MetaspaceSize=1g",
    }
    # Start outside the repository so Python workers can't import the package, as on executors that don't have it.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Sample data with a few thousand rows per feed and realistic data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Sample data with ten times as many rows, for measuring rare cases."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A few hundred edge-case rows with far more key collisions, ties and boundary values than real data."""
    tables = make_edge_case_tables()
    return write_tables(
        tmp_path_factory.mktemp("awkward"), tables | make_edge_case_archives(tables)
    )


@pytest.fixture(scope="session", autouse=True)
def started_runs(request, spark, sample_dir, awkward_dir, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    data_dirs = {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "hot": awkward_dir,
        "crowded": awkward_dir,
        "empty": empty_dir,
    }
    limits = {
        "hot": TINY_LIMITS,
        "crowded": {settings.BLOCK_ROWS.key: TINY_LIMITS[settings.BLOCK_ROWS.key]},
    }

    def run_job(name, scenario):
        # Jobs run concurrently, so each gets its own session and its own database in the catalog.
        session = spark.newSession()
        session.sql(f"CREATE DATABASE {name}_{scenario}")
        session.catalog.setCurrentDatabase(f"{name}_{scenario}")
        job = all_jobs()[name]
        warehouse = Warehouse(session)
        options = (
            {"out_dir": warehouse.location}
            if "out_dir" in inspect.signature(job).parameters
            else {}
        )
        with configured(session, limits.get(scenario, {})):
            return JobRun(
                name,
                data_dirs[scenario],
                warehouse,
                job(session, data_dirs[scenario], **options).toArrow(),
            )

    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    selected_cases = dict.fromkeys(
        filter(None, map(_get_run_param, request.session.items))
    )
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs):
    return started_runs[request.param].result()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def tiny_limits(spark):
    """Lower the hot key thresholds so that a handful of rows exercises the skew-handling plans."""
    with configured(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["usual_limits", "tiny_limits"])
def any_limits(request):
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")
