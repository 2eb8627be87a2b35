"""End-to-end tests from input folders to published reports, including interrupted, resumed and repeated runs."""

import csv
import re
from collections import Counter
from pathlib import Path

import pytest

from counterfoil import cli
from counterfoil.operators.detail import DETAIL_COLUMNS, DETAIL_SCHEMA
from counterfoil.operators.frames import create_local_df
from counterfoil.plans import loading
from counterfoil.plans.run import (
    TABLES,
    ReconciliationRun,
    StepFailedError,
    refresh_tables,
    summarise_tables,
)
from counterfoil.schemas import LEDGER_FIELDS, PORTAL_FIELDS
from counterfoil.session import configured
from counterfoil.sinks.reports import (
    COMPLETE_MARKER,
    REPORTS,
    read_report,
    write_reports,
)
from counterfoil.sources.exports import list_exports
from counterfoil.sources.xlsx import read_sheet_rows
from counterfoil.storage.files import get_uri_path
from tests.support import worked_case
from tests.support.exports import read_archived_ledger_rows, read_archived_portal_rows
from tests.support.feeds import entry, make_df, line, write_tables
from tests.support.runs import parametrize_job_runs
from tests.support.spark import (
    assert_same_rows,
    to_multiset,
    by_sql,
    stopping_before_commit,
    collect_tuples,
)


def read_csv_rows(folder):
    """Read a report's CSV files in filename order without Spark, as an external consumer would."""
    rows = []
    for path in sorted(Path(get_uri_path(folder)).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def make_report_tables(spark, detail_rows):
    detail_df = create_local_df(spark, detail_rows, DETAIL_SCHEMA).repartition(3)
    return {
        report.table: (
            create_local_df(spark, [], report.schema)
            if report.is_summary
            else detail_df
        )
        for report in REPORTS
    }


def test_cli_generates_reports_from_export_folders(spark, tmp_path, warehouse, capsys):
    assert (
        cli.main(
            [
                "reconcile",
                *worked_case.write_export_folders(tmp_path),
                warehouse.location,
            ]
        )
        == 0
    )
    run_folder = capsys.readouterr().out.strip()
    assert re.search(r"/validation_result_\d{8}_\d{6}$", run_folder)
    assert {path.name for path in Path(get_uri_path(run_folder)).iterdir()} == {
        COMPLETE_MARKER,
        *(r.title for r in REPORTS),
    }
    expected = [
        (*row, flag)
        for row, flag in zip(worked_case.EXPECTED_INVOICES, worked_case.EXPECTED_FLAGS)
    ]
    assert to_multiset(read_report(spark, run_folder, REPORTS[3], "csv")) == Counter(
        expected
    )
    quarantine_tables = (
        loading.QUARANTINED_RECORDS,
        loading.QUARANTINED_WORKBOOKS,
        loading.QUARANTINED_ROWS,
    )
    assert [warehouse.table(name).read().count() for name in quarantine_tables] == [
        2,
        1,
        1,
    ]
    assert collect_tuples(
        spark.newSession().sql("SELECT count(*) FROM invoices_matched")
    ) == [(4,)]


def test_cli_runs_single_job_with_options(spark, tmp_path, capsys):
    feeds = {
        "ledger_entries": [entry(1, "7", day="2024-05-20")],
        "portal_lines": [line(2, "7")],
    }
    args = [
        write_tables(tmp_path / "in", feeds),
        str(tmp_path / "out"),
        "--max-days",
        "19",
    ]
    assert cli.main(["tolerance_matches", *args]) == 0
    assert collect_tuples(spark.read.parquet(capsys.readouterr().out.strip())) == [
        (1, 2, 0, 19, 1)
    ]


def test_repeatedly_resumed_run_matches_uninterrupted_run(spark, warehouse):
    for name in TABLES:
        warehouse.store(
            name,
            create_local_df(spark, [("left by an earlier run",)], "gstin string"),
            "earlier",
        )
    run, feeds, committed_parts = (
        ReconciliationRun(warehouse),
        worked_case.make_feeds(spark),
        {},
    )
    for failing_table in ("tally_invoices", "invoices_matched", "all_invoices_stats"):
        with stopping_before_commit(warehouse, failing_table), pytest.raises(
            StepFailedError, match=failing_table
        ):
            refresh_tables(*feeds, run)
        with pytest.raises(StepFailedError, match="has not committed"):
            run.publish()
        committed_tables = [
            name for name in TABLES if run.run_id in warehouse.table(name).labels()
        ]
        committed_parts = {
            name: warehouse.table(name).parts() for name in committed_tables
        } | committed_parts

    tables = refresh_tables(*feeds, ReconciliationRun(warehouse, run_id=run.run_id))
    assert len(committed_parts) == 6 and committed_parts == {
        name: warehouse.table(name).parts() for name in committed_parts
    }
    assert to_multiset(tables["all_invoices"]) == Counter(worked_case.EXPECTED_INVOICES)
    assert set(collect_tuples(summarise_tables(tables))) == {
        ("gst_invoices", 8, 4, None, None),
        ("tally_invoices", 9, 4, None, None),
        ("all_invoices", 12, 5, 3286, 3983),
        ("all_invoices_stats", 5, 5, 3286, 3983),
        ("invoices_matched", 4, 3, 2242, 2242),
        ("invoices_not_matched", 7, 4, 1044, 741),
        ("not_matched_invoices_stats", 4, 4, 1044, 741),
    }


def test_strict_run_quarantines_malformed_row_and_fails(spark, warehouse):
    feeds = make_df(
        spark, "ledger_entries", [entry(1, "7", total="1,000.00")]
    ), make_df(spark, "portal_lines", [])
    with pytest.raises(StepFailedError, match="gross_total is malformed: '1,000.00'"):
        refresh_tables(*feeds, ReconciliationRun(warehouse, strict=True))
    assert warehouse.table(loading.QUARANTINED_ROWS).read().count() == 1
    assert not warehouse.table("all_invoices").parts()


def test_published_csv_preserves_row_order_and_special_characters(spark, tmp_path):
    # Synthetic supplier names covering edge cases that CSV writers often mishandle.
    names = [
        None,
        "",
        "null",
        'a,"b"',
        "x\ny",
        "x\r\ny",
        "x\ry",
        "back\\",
        "#1",
        "é\N{GRINNING FACE}",
        '""',
        "7 ",
    ]
    rows = [(name, *row[1:]) for name, row in zip(names, worked_case.EXPECTED_INVOICES)]
    tables = make_report_tables(spark, rows)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        folder = write_reports(tables, str(tmp_path), run_id="april", fmt="csv")
    assert to_multiset(read_report(spark, folder, REPORTS[0], "csv")) == Counter(rows)
    csv_rows = read_csv_rows(f"{folder}/{REPORTS[0].title}")
    assert [row["supplier"] for row in csv_rows] == [name or "" for name in names]
    assert tuple(csv_rows[0]) == DETAIL_COLUMNS
    with pytest.raises(FileExistsError):
        write_reports(tables, str(tmp_path), run_id="april")


def test_xlsx_reports_highlight_mismatched_invoice_numbers_in_red(spark, tmp_path):
    folder = write_reports(
        make_report_tables(spark, worked_case.EXPECTED_INVOICES),
        str(tmp_path),
        fmt="xlsx",
    )
    sheet_df = read_sheet_rows(
        list_exports(spark, f"{folder}/All Invoices", ".xlsx"), 9
    ).orderBy("row_no")
    assert collect_tuples(sheet_df.select("red_columns")) == [
        ([5, 6] if flag else [],) for flag in [False, *worked_case.EXPECTED_FLAGS]
    ]
    header_only_df = read_sheet_rows(
        list_exports(spark, f"{folder}/{REPORTS[1].title}", ".xlsx"), 6
    )
    assert collect_tuples(header_only_df.select("cells")) == [
        (list(REPORTS[1].columns),)
    ]


@parametrize_job_runs("result_workbooks", on=["empty"])
def test_empty_feeds_produce_five_header_only_sheets(run):
    assert run.rows["row_count"].to_pylist() == [0] * 5
    assert_same_rows(run.rows, by_sql(run.data_dir, run.job))


@parametrize_job_runs("table_catalog", on=["awkward", "empty"])
def test_new_session_describes_all_seven_tables(run):
    staging_tables = {
        "gst_invoices": ("typed_lines", PORTAL_FIELDS),
        "tally_invoices": ("typed_entries", LEDGER_FIELDS),
    }
    expected = []
    for name, (definition, columns) in (
        staging_tables
        | {report.table: (report.table, report.columns) for report in REPORTS}
    ).items():
        rows = by_sql(run.data_dir, definition)
        for position, column in enumerate(columns, 1):
            values = rows[column].to_pylist()
            data_type = str(rows[column].type).removesuffix("32[day]")
            expected.append(
                (
                    name,
                    column,
                    position,
                    data_type,
                    len(values),
                    values.count(None),
                    len(set(values) - {None}),
                )
            )
    assert len(expected) == 50 and to_multiset(run.rows) == Counter(expected)


@parametrize_job_runs("reconcile_exports")
def test_archived_export_reconciliation_matches_sql_definition(run, tmp_path):
    def to_table_rows(rows, id_column, fields):
        return [
            {id_column: i, **dict(zip(fields, row[2:]))} for i, row in enumerate(rows)
        ]

    tables = {
        "portal_lines": to_table_rows(
            read_archived_portal_rows(run.data_dir), "line_id", PORTAL_FIELDS
        ),
        "ledger_entries": to_table_rows(
            read_archived_ledger_rows(run.data_dir), "entry_id", LEDGER_FIELDS
        ),
    }
    assert_same_rows(
        run.rows, by_sql(write_tables(tmp_path, tables), "flag_number_mismatch")
    )
