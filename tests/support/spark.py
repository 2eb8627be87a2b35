import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from counterfoil import settings
from counterfoil.definitions import definition
from counterfoil.storage import files, tables

TINY_LIMITS = {
    settings.BLOCK_ROWS.key: 4,
    settings.TILE_ROWS.key: 3,
    settings.GROUP_ROWS.key: 6,
    settings.TASK_LINKS.key: 6,
}


def run_sql(folder, sql) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def by_sql(folder, name) -> pa.Table:
    """Run the named SQL definition against the tables in a folder."""
    return run_sql(folder, definition(name))


def to_arrow(data) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def collect_tuples(data) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples in row order, with timestamps as epoch microseconds."""
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in to_arrow(data).columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def to_multiset(data) -> Counter:
    return Counter(collect_tuples(data))


def records(data) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in to_arrow(data).to_pylist()]


def assert_same_rows(actual, expected):
    actual = to_arrow(actual)
    expected = to_arrow(expected)
    assert actual.column_names == expected.column_names
    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:3]}, lacking {list(missing)[:3]}"


def collect_stage_metrics(spark, action) -> list:
    """Run ``action`` and return Spark's task metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_scanned_rows(spark, action) -> int:
    """Run ``action`` and return the total number of input rows from its scans."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def measure_max_shuffle_rows(spark, action) -> int:
    """Run ``action`` and return the largest number of shuffle rows written by a single stage."""
    return max(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_before_commit(warehouse, table_name):
    """Simulate a job crash after a table's data files are written but before they are committed."""

    def write_or_fail(uri, *args):
        if uri.startswith(f"{warehouse.path(table_name)}/"):
            raise Stopped(table_name)
        files.write_file(uri, *args)

    with mock.patch.object(
        tables, "files", SimpleNamespace(**vars(files) | {"write_file": write_or_fail})
    ):
        yield
