"""Publish the five reconciliation reports to a timestamped run folder."""

import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    get,
    lit,
    regexp_extract,
    when,
)

from counterfoil.functions.amounts import sum_or_zero
from counterfoil.operators.detail import (
    DETAIL_COLUMNS,
    DETAIL_SCHEMA,
    NUMBER_COLUMNS,
    date_order,
    flag_number_mismatch,
    report_date,
)
from counterfoil.operators.summaries import (
    ALL_TOTALS,
    NOT_MATCHED_TOTALS,
    position_order,
)
from counterfoil.session import run_concurrently
from counterfoil.sinks.xlsx import Sheet, write_workbooks
from counterfoil.sources.exports import list_exports
from counterfoil.sources.xlsx import read_all_sheets
from counterfoil.storage import files

RUN_FOLDER_PREFIX = "validation_result_"
COMPLETE_MARKER = "_COMPLETE"
FORMATS = ("parquet", "csv", "xlsx", "workbook")

# Maximum rows per report in each five-sheet workbook.
SHEET_ROWS = 5_000

# Standard CSV quoting, with no trimming or conversion. Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The CSV reader needs a null sentinel to distinguish "" from null. This one is safe: no staged value starts with a space.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": " null",
    "multiLine": True,
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class Report:
    """A report definition, including its source table and its ledger and portal amount columns."""

    title: str
    table: str
    amounts: tuple[str, str] = ("tally_gross_total", "gst_invoice_value")
    is_summary: bool = False
    is_flagged: bool = False

    @property
    def schema(self) -> str:
        if self.is_summary:
            metrics_ddl = ", ".join(
                f"{name} double"
                for name in (*self.amounts, "tally_diff_gst_value", "ptg_diff")
            )
            return f"supplier string, gstin string, {metrics_ddl}, position bigint"
        return (
            f"{DETAIL_SCHEMA}, invoice_number_mismatch boolean"
            if self.is_flagged
            else DETAIL_SCHEMA
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The display columns, which exclude the sort position and the mismatch flag."""
        summary_columns = (
            "supplier",
            "gstin",
            *self.amounts,
            "tally_diff_gst_value",
            "ptg_diff",
        )
        return summary_columns if self.is_summary else DETAIL_COLUMNS


ALL_INVOICES = Report("All Invoices", "all_invoices", is_flagged=True)
REPORTS = (
    Report("Not Matched Invoices", "invoices_not_matched"),
    Report(
        "Not Matched Invoices Stats",
        "not_matched_invoices_stats",
        NOT_MATCHED_TOTALS,
        is_summary=True,
    ),
    Report("Matched Invoices", "invoices_matched"),
    ALL_INVOICES,
    Report("All Invoices Stats", "all_invoices_stats", ALL_TOTALS, is_summary=True),
)


def _run_folder(out_dir: str, run_id: str | None) -> str:
    existing_names = {
        entry.base_name for entry in files.list_folder(out_dir, missing_ok=True)
    }
    while (
        name := RUN_FOLDER_PREFIX + (run_id or f"{datetime.now(UTC):%Y%m%d_%H%M%S}")
    ) in existing_names:
        if run_id:
            raise FileExistsError(f"{out_dir}/{name} holds an earlier run")
        time.sleep(0.2)
    return f"{out_dir}/{name}"


def _build_sheet(table: DataFrame, report: Report) -> Sheet:
    order = [col("position")] if report.is_summary else [report_date(), col("gstin")]
    if not report.is_flagged:
        return Sheet(report.title, table, report.columns, order)
    is_mismatch = col("invoice_number_mismatch")
    return Sheet(
        report.title,
        flag_number_mismatch(table),
        report.columns,
        order,
        is_mismatch,
        NUMBER_COLUMNS,
    )


def _write_report(table: DataFrame, report: Report, run_folder: str, fmt: str) -> None:
    folder = f"{run_folder}/{report.title}"
    if fmt == "xlsx":
        write_workbooks([_build_sheet(table, report)], folder)
        return
    report_df = flag_number_mismatch(table) if report.is_flagged else table
    order = position_order() if report.is_summary else date_order()
    report_df.orderBy(*order).write.format(fmt).options(
        **(_CSV_OPTIONS if fmt == "csv" else {})
    ).save(folder)


def write_reports(
    tables: Mapping[str, DataFrame],
    out_dir: str,
    run_id: str | None = None,
    fmt: str = "parquet",
    sheet_rows: int = SHEET_ROWS,
) -> str:
    """Write the five derived tables, keyed by table name, as reports and return the new run folder.

    Each report gets a subfolder; reading its files in name order yields the rows in report order. The ``workbook``
    format instead writes one sheet per report, of up to ``sheet_rows`` rows, to every file. Empty reports keep their
    header. The ``_COMPLETE`` marker is written after all five reports. Previous run folders are never modified.
    """
    if fmt not in FORMATS:
        raise ValueError(f"fmt must be one of {', '.join(FORMATS)}, not {fmt!r}")
    spark = tables[ALL_INVOICES.table].sparkSession
    run_folder = _run_folder(files.qualify_uri(spark, out_dir), run_id)
    if fmt == "workbook":
        write_workbooks(
            [_build_sheet(tables[report.table], report) for report in REPORTS],
            run_folder,
            sheet_rows=sheet_rows,
        )
    else:
        run_concurrently(
            spark,
            [
                partial(_write_report, tables[report.table], report, run_folder, fmt)
                for report in REPORTS
            ],
        )
    files.write_file(f"{run_folder}/{COMPLETE_MARKER}", b"")
    return run_folder


def read_report(
    spark: SparkSession, run_folder: str, report: Report, fmt: str = "parquet"
) -> DataFrame:
    """Read back a published Parquet or CSV report, preserving its values exactly."""
    options = _CSV_READ_OPTIONS if fmt == "csv" else {}
    return (
        spark.read.format(fmt)
        .schema(report.schema)
        .options(**options)
        .load(f"{run_folder}/{report.title}")
    )


def summarise_sheets(spark: SparkSession, run_folder: str) -> DataFrame:
    """Read back a run's five-sheet workbooks and return the header, row counts and totals of each sheet."""
    is_data_row = col("row_no") > 1

    def sum_amount(feed_index: int) -> Column:
        column_indexes = lit(
            [report.columns.index(report.amounts[feed_index]) for report in REPORTS]
        )
        return sum_or_zero(
            get("cells", get(column_indexes, col("sheet_no") - 1)).cast("double"),
            is_data_row,
        )

    is_red = col("red_columns") == lit(
        [DETAIL_COLUMNS.index(name) + 1 for name in NUMBER_COLUMNS]
    )
    workbook_no = (
        regexp_extract("file_path", "[0-9]+", 0).cast("bigint").alias("workbook_no")
    )
    rows = read_all_sheets(
        list_exports(spark, run_folder, ".xlsx"), len(DETAIL_COLUMNS)
    )
    return rows.groupBy(
        workbook_no, col("sheet_no").cast("bigint").alias("sheet_no"), "title"
    ).agg(
        F.max(when(~is_data_row, array_join("cells", ","))).alias("header"),
        count_if(is_data_row).alias("row_count"),
        count_if(is_red).alias("red_rows"),
        sum_amount(0).alias("ledger_total"),
        sum_amount(1).alias("portal_total"),
    )
