"""Tests that streaming output matches the batch definition regardless of arrival order or interruptions."""

import time
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from counterfoil.schemas import PORTAL_FIELDS
from counterfoil.streaming.base import read_feed_streams
from counterfoil.streaming.feed_health import FeedHealthJob
from counterfoil.streaming.matches import LiveMatchesJob
from counterfoil.streaming.new_invoices import NewInvoicesJob
from counterfoil.streaming.overdue import OverdueEntriesJob
from counterfoil.streaming.portal_files import PortalIngestJob, read_export_stream
from counterfoil.streaming.supplier_gap import SupplierGapJob
from tests.support.exports import (
    PORTAL_CSV_PREAMBLE,
    read_archived_portal_rows,
    write_folder,
)
from tests.support.feeds import make_arrow_table, read_table_rows, write_tables
from tests.support.runs import parametrize_job_runs
from tests.support.spark import (
    assert_same_rows,
    to_multiset,
    by_sql,
    records,
    stopping_before_commit,
    collect_tuples,
)


def write_feed_batch(source_dir, input_dir, batch_name, select_rows):
    for table in ("ledger_entries", "portal_lines"):
        folder = Path(input_dir) / f"{table}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, select_rows(read_table_rows(source_dir, table))),
            folder / f"{batch_name}.parquet",
        )


@pytest.mark.parametrize(
    ("job_class", "definition", "last_table"),
    [
        (NewInvoicesJob, "stream_new_invoices", "invoice_versions"),
        (LiveMatchesJob, "stream_matches", "received_rows"),
        (OverdueEntriesJob, "stream_overdue_entries", "entry_alerts"),
        (SupplierGapJob, "stream_supplier_gap", "current_totals"),
        (FeedHealthJob, "stream_feed_health", "feed_health"),
    ],
)
def test_stream_handles_out_of_order_rows_and_mid_batch_failure(
    spark, awkward_dir, tmp_path, warehouse, job_class, definition, last_table
):
    input_dir = tmp_path / "watched"

    def process_available():
        ledger_stream, portal_stream = read_feed_streams(spark, input_dir)
        return job_class(warehouse).catch_up(
            *(
                [portal_stream]
                if job_class is NewInvoicesJob
                else [ledger_stream, portal_stream]
            )
        )

    def in_first_batch(index, row):
        return index % 2 and row["received_at"].year == 2024

    write_feed_batch(
        awkward_dir,
        input_dir,
        "first",
        lambda rows: [row for i, row in enumerate(rows) if in_first_batch(i, row)],
    )
    assert_same_rows(process_available(), by_sql(input_dir, definition))
    write_feed_batch(
        awkward_dir,
        input_dir,
        "second",
        lambda rows: [row for i, row in enumerate(rows) if not in_first_batch(i, row)],
    )
    with stopping_before_commit(warehouse, last_table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        process_available()
    assert_same_rows(process_available(), by_sql(awkward_dir, definition))


def test_running_stream_ingests_files_as_they_arrive(
    spark, awkward_dir, tmp_path, warehouse
):
    job = FeedHealthJob(warehouse)
    input_dir = tmp_path / "watched"
    write_feed_batch(awkward_dir, input_dir, "first", lambda rows: rows[:50])
    write_feed_batch(awkward_dir, tmp_path / "outbox", "second", lambda rows: rows[50:])
    query = job.start(*read_feed_streams(spark, input_dir), every="200 milliseconds")
    try:
        query.processAllAvailable()
        for staged_file in (tmp_path / "outbox").glob("*/second.parquet"):
            (input_dir / staged_file.parent.name / staged_file.name).hardlink_to(
                staged_file
            )
        # Wait twice: the first call may return based on a file listing taken just before the files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read(), by_sql(awkward_dir, "stream_feed_health"))


def test_exports_are_ingested_exactly_once_across_restarts(spark, tmp_path, warehouse):
    input_dir = tmp_path / "in [1]"
    job = PortalIngestJob(warehouse)
    write_folder(
        input_dir,
        {
            "a.csv": PORTAL_CSV_PREAMBLE + "GA,1,R,1-4-2023,5\nGA,2,R,soon,\nshort\n",
            "b.csv": b"\xff",
        },
    )
    with stopping_before_commit(warehouse, "portal_records"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.catch_up(read_export_stream(spark, input_dir, ".csv"))
    write_folder(
        input_dir,
        dict.fromkeys(["c.csv", "_d.csv"], PORTAL_CSV_PREAMBLE + "GA,1,R,1-4-2023,5\n"),
    )
    for _ in range(2):
        job.catch_up(read_export_stream(spark, input_dir, ".csv"))
    assert sorted(collect_tuples(job.read().select("file_path", "record_no"))) == [
        ("_d.csv", 4),
        ("a.csv", 4),
        ("c.csv", 4),
    ]
    assert sorted(
        collect_tuples(job.quarantine.read().select("file_path", "reason"))
    ) == [
        ("a.csv", "short_record"),
        ("a.csv", "unreadable_date_and_value"),
        ("b.csv", "not_utf8"),
    ]


def test_running_stream_ingests_files_with_names_spark_ignores(
    spark, tmp_path, warehouse
):
    input_dir = tmp_path / "in"
    job = PortalIngestJob(warehouse)
    file_names = [".b.csv", "_a.csv", "c:1.csv"]
    input_dir.mkdir()
    write_folder(
        tmp_path / "outbox",
        dict.fromkeys(file_names, PORTAL_CSV_PREAMBLE + "GA,1,R,1-4-2023,5\n"),
    )
    query = job.start(read_export_stream(spark, input_dir, ".csv"), every="1 second")
    try:
        while not query.lastProgress:
            query.awaitTermination(0.2)
        for name in file_names:
            (input_dir / name).hardlink_to(tmp_path / "outbox" / name)
        deadline = time.monotonic() + 120
        while job.read().count() < len(file_names) and time.monotonic() < deadline:
            query.awaitTermination(0.5)
    finally:
        query.stop()
    assert sorted(collect_tuples(job.read().select("file_path"))) == [
        (name,) for name in file_names
    ]


@parametrize_job_runs("stream_portal_files")
def test_streamed_exports_match_cleaned_batch_load(run, tmp_path):
    rows = read_archived_portal_rows(run.data_dir)
    lines = [
        {"line_id": i, **dict(zip(PORTAL_FIELDS, row[2:]))}
        for i, row in enumerate(rows)
    ]
    clean_rows = records(
        by_sql(write_tables(tmp_path, {"portal_lines": lines}), "clean_portal_lines")
    )
    assert to_multiset(run.rows) == Counter(
        (*rows[row.line_id][:4], row.invoice_date, row.total) for row in clean_rows
    )
