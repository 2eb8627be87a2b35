"""Tests that a small batch scans and shuffles only a small fraction of a large stored state."""

from datetime import timedelta

import pytest

from counterfoil.incremental.reconciliation import IncrementalReconciliation
from counterfoil.storage.scratch import materialize
from counterfoil.storage.tables import Warehouse
from counterfoil.streaming.overdue import OverdueEntriesJob
from counterfoil.streaming.supplier_gap import SupplierGapJob
from tests.support.feeds import BASE_TIMESTAMP, entry, make_df, line
from tests.support.spark import measure_max_shuffle_rows, count_scanned_rows

ROWS_PER_FEED = 150_000
MAX_SCAN_FRACTION = 0.05


def history(spark):
    """Generate 400 days of ledger entries and portal lines that don't match each other."""
    df = spark.range(ROWS_PER_FEED, numPartitions=1).selectExpr(
        *(
            "id AS entry_id",
            "id AS line_id",
            "concat('G', id % 997) AS gstin",
            "string(id) AS value",
        ),
        *(
            "concat('L', id) AS invoice_number",
            "concat('P', id) AS number",
            "string(-id - 1) AS gross_total",
        ),
        *(
            "'Acme' AS supplier",
            "'' AS particulars",
            f"timestamp_seconds({BASE_TIMESTAMP.timestamp()} - id * 230) AS received_at",
        ),
    )
    return df.selectExpr("*", "'2024-05-01' AS date"), df.selectExpr(
        "*", "'01-05-2024' AS date"
    ).drop("supplier")


@pytest.mark.parametrize(
    "job_class", [IncrementalReconciliation, SupplierGapJob, OverdueEntriesJob]
)
def test_one_row_per_feed_scans_under_five_percent_of_history(
    spark, warehouse, job_class
):
    job = job_class(warehouse)

    def process_batch(label, *feeds):
        if job_class is IncrementalReconciliation:
            job.apply_batch(*feeds)
        else:
            job.store(materialize(job.transform(*feeds)), label)

    process_batch("history", *history(spark))
    late_fields = {"gstin": "G7", "received_at": BASE_TIMESTAMP + timedelta(hours=1)}
    feeds = make_df(
        spark, "ledger_entries", [entry(-1, "P7", 7, **late_fields)]
    ), make_df(spark, "portal_lines", [line(-1, "L7", -8, **late_fields)])
    assert (
        0
        < count_scanned_rows(spark, lambda: process_batch("late", *feeds))
        < MAX_SCAN_FRACTION * 2 * ROWS_PER_FEED
    )


def test_batch_too_large_to_broadcast_does_not_shuffle_history(spark, tmp_path):
    session = spark.newSession()
    history_size = 20_000
    batch_size = 1_100
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    job, (ledger_df, portal_df) = IncrementalReconciliation(
        Warehouse(session, str(tmp_path))
    ), history(session)
    job.apply_batch(
        ledger_df.filter(f"entry_id < {history_size}"),
        portal_df.filter(f"line_id < {history_size}"),
    )
    matching_lines_df = portal_df.filter(f"line_id < {batch_size}").selectExpr(
        "-line_id - 1 AS line_id",
        "gstin",
        "invoice_number AS number",
        "date",
        "gross_total AS value",
    )
    assert (
        measure_max_shuffle_rows(
            spark, lambda: job.apply_batch(ledger_df.limit(0), matching_lines_df)
        )
        <= 3 * batch_size
    )
    assert (
        job.detail().dropna().count() == batch_size
        and job.detail().count() == 2 * history_size
    )
