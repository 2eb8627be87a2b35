"""Tests that incremental loads give the same tables regardless of batching, ordering, replays or interruptions."""

from collections import Counter, defaultdict

import pytest

from counterfoil.incremental.corrections import CorrectedLedger
from counterfoil.incremental.portal_versions import PortalInvoices
from counterfoil.incremental.reconciliation import IncrementalReconciliation
from counterfoil.incremental.workbooks import WorkbookLoader
from tests.support import exports
from tests.support.feeds import entry, make_df, line, read_table_rows, write_tables
from tests.support.runs import parametrize_job_runs
from tests.support.spark import (
    Stopped,
    assert_same_rows,
    to_multiset,
    by_sql,
    records,
    stopping_before_commit,
    collect_tuples,
)

FEED_TABLES = ("ledger_entries", "portal_lines")


def test_incremental_reconciliation_matches_full_recompute_after_each_batch(
    spark, awkward_dir, tmp_path, warehouse
):
    reconciliation = IncrementalReconciliation(warehouse)
    ingested_rows = defaultdict(list)
    for batch_index in range(3):
        batch = {
            name: read_table_rows(awkward_dir, name)[batch_index::3]
            for name in FEED_TABLES
        }
        batch_dfs = [make_df(spark, name, rows) for name, rows in batch.items()]
        if batch_index == 1:
            with stopping_before_commit(warehouse, "reconciliation"), pytest.raises(
                Stopped
            ):
                reconciliation.apply_batch(*batch_dfs)
        reconciliation.apply_batch(*batch_dfs)
        for name, rows in batch.items():
            ingested_rows[name] += rows
        assert_same_rows(
            reconciliation.detail(),
            by_sql(
                write_tables(tmp_path / str(batch_index), ingested_rows), "all_invoices"
            ),
        )
    parts_before_replay = reconciliation.table.parts()
    reconciliation.apply_batch(*batch_dfs)
    assert reconciliation.table.parts() == parts_before_replay


def test_small_batch_writes_only_changed_blocks(spark, warehouse):
    def apply_and_get_parts(entries, lines):
        reconciliation.apply_batch(
            make_df(spark, "ledger_entries", entries),
            make_df(spark, "portal_lines", lines),
        )
        return reconciliation.table.parts()

    reconciliation = IncrementalReconciliation(warehouse)
    unaffected_lines = [
        line(row_id, f"B{row_id}", row_id, "GZ") for row_id in range(100, 3_000)
    ]
    [base_part] = apply_and_get_parts(
        [], [*unaffected_lines, line(1, "1", gstin="GC"), line(2, "2", gstin="GB")]
    )
    # An unparseable entry provides GB's supplier name, and GA's line supersedes GC's for invoice number 1.
    late_batch = [entry(1, "9", total="unreadable", gstin="GB", supplier="Birch")], [
        line(3, "1", gstin="GA")
    ]
    parts = apply_and_get_parts(*late_batch)
    assert parts[0] == base_part
    assert {
        row.gstin for row in records(reconciliation.table.read_parts(parts[1:]))
    } == {"GA", "GB", "GC"}
    assert apply_and_get_parts(*late_batch) == parts
    expected = {
        ("GA", None): 1,
        ("GB", "Birch"): 1,
        ("GZ", None): len(unaffected_lines),
    }
    assert to_multiset(reconciliation.detail().select("gstin", "supplier")) == expected


def test_failure_between_append_and_manifest_commit_creates_no_duplicates(
    tmp_path, warehouse
):
    loader = WorkbookLoader(
        exports.write_folder(
            tmp_path / "in", {"a.xlsx": exports.build_ledger_workbook([["a"]])}
        ),
        warehouse,
    )
    with stopping_before_commit(warehouse, "workbook_manifest"), pytest.raises(Stopped):
        loader.load(2023)
    exports.write_folder(
        tmp_path / "in",
        {"b.xlsx": exports.build_ledger_workbook([["b"], ["b"]]), "c.xlsx": b""},
    )
    loader.load(2024)
    assert sorted(collect_tuples(loader.staging.read().select("date"))) == [
        ("a",),
        ("b",),
        ("b",),
    ]
    assert sorted(collect_tuples(loader.manifest())) == [
        ("a.xlsx", 2023, "loaded", 1),
        ("b.xlsx", 2024, "loaded", 2),
        ("c.xlsx", 2024, "unreadable", 0),
    ]


@parametrize_job_runs("incremental_workbook_load")
def test_yearly_incremental_loads_match_full_load(run):
    rows = exports.read_archived_ledger_rows(run.data_dir)
    readable_sheets = exports.read_archived_sheets(run.data_dir)
    archived_files = exports.select_archived_files(
        run.data_dir, "ledger_files", ".xlsx"
    )
    year_by_file = {
        file["file_path"]: file["modified_at"].year for file in archived_files
    }
    row_counts = Counter(row[0] for row in rows)
    expected = [
        (
            name,
            year_by_file[name],
            "loaded" if name in readable_sheets else "unreadable",
            row_counts[name],
        )
        for name in year_by_file
    ]
    assert to_multiset(run.rows) == Counter(expected)
    staging = run.warehouse.table("tally_invoices")
    assert to_multiset(staging.read()) == Counter(rows) and len(
        staging.labels()
    ) == len(set(year_by_file.values()))


def test_portal_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, warehouse
):
    invoices = PortalInvoices(warehouse)
    lines = read_table_rows(awkward_dir, "portal_lines")
    for batch in (lines[20:], lines[:20], lines[10:30]):
        invoices.merge(make_df(spark, "portal_lines", batch))
    assert_same_rows(invoices.read(), by_sql(awkward_dir, "upsert_portal_invoices"))


def test_corrections_can_arrive_out_of_order_and_before_their_entries(
    spark, awkward_dir, warehouse
):
    ledger = CorrectedLedger(warehouse)
    corrections = read_table_rows(awkward_dir, "ledger_corrections")
    ledger.add_corrections(make_df(spark, "ledger_corrections", corrections[:70]))
    ledger.add_entries(
        make_df(spark, "ledger_entries", read_table_rows(awkward_dir, "ledger_entries"))
    )
    ledger.add_corrections(make_df(spark, "ledger_corrections", corrections[40:]))
    assert_same_rows(ledger.read(), by_sql(awkward_dir, "merge_ledger_corrections"))
    invalid_change_ids = {
        (row["change_id"],)
        for row in corrections
        if row["change_type"] not in ("upsert", "delete")
    }
    assert to_multiset(ledger.quarantine.read().select("change_id")) == Counter(
        invalid_change_ids
    )


@parametrize_job_runs("run_to_run_changes")
def test_changes_match_diff_of_two_full_runs(run, tmp_path):
    def get_state(row):
        return (
            "matched" if row.pair_count else "open",
            row.total,
            row.gstin,
            row.invoice_date,
        )

    def load_invoice_states(data_dir):
        return {
            (row.feed, row.invoice_number): get_state(row)
            for row in records(by_sql(data_dir, "invoices"))
        }

    earlier_feeds = {
        name: [
            row
            for row in read_table_rows(run.data_dir, name)
            if row["received_at"].year < 2025
        ]
        for name in FEED_TABLES
    }
    before = defaultdict(
        lambda: ("absent", None),
        load_invoice_states(write_tables(tmp_path, earlier_feeds)),
    )
    changes = [
        (key, before[key], new)
        for key, new in load_invoice_states(run.data_dir).items()
        if before[key] != new
    ]
    assert to_multiset(run.rows) == Counter(
        (*key, new[2], old[0], new[0], old[1], new[1]) for key, old, new in changes
    )


@parametrize_job_runs("correction_impact")
def test_correction_impact_matches_diff_of_unmatched_reports(run, tmp_path):
    def load_supplier_gaps(data_dir):
        gaps_by_gstin = defaultdict(list)
        for row in records(by_sql(data_dir, "invoices_not_matched")):
            gaps_by_gstin[row.gstin].append(
                (row.tally_gross_total or 0) - (row.gst_invoice_value or 0)
            )
        return gaps_by_gstin

    corrected_entries = by_sql(run.data_dir, "merge_ledger_corrections").to_pylist()
    feeds = {
        "ledger_entries": corrected_entries,
        "portal_lines": read_table_rows(run.data_dir, "portal_lines"),
    }
    before = load_supplier_gaps(run.data_dir)
    after = load_supplier_gaps(write_tables(tmp_path, feeds))
    metrics = [
        (
            gstin,
            len(before[gstin]),
            len(after[gstin]),
            sum(before[gstin]),
            sum(after[gstin]),
        )
        for gstin in {*before, *after}
    ]
    assert to_multiset(run.rows) == Counter(
        row for row in metrics if row[1::2] != row[2::2]
    )
