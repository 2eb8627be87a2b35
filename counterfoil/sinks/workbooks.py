"""Monthly workbooks of the full reconciliation, for manual review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    raise_error,
    substring_index,
    when,
)

from counterfoil.functions.amounts import sum_or_zero
from counterfoil.functions.dates import month_label
from counterfoil.operators.detail import (
    DETAIL_COLUMNS,
    NUMBER_COLUMNS,
    all_invoices,
    date_order,
    flag_number_mismatch,
    report_date,
)
from counterfoil.sinks.reports import ALL_INVOICES
from counterfoil.sinks.xlsx import ROWS_PER_WORKBOOK, Sheet, write_workbooks
from counterfoil.sources.tables import read_feeds
from counterfoil.sources.xlsx import read_sheet_rows
from counterfoil.storage.scratch import materialize
from counterfoil.storage.tables import Warehouse


def write_monthly_workbooks(
    detail: DataFrame, folder: str, rows_per_workbook: int = ROWS_PER_WORKBOOK
) -> DataFrame:
    """Write detail rows to ``<folder>/<yyyy-MM>/``, mismatched invoice numbers in bold red; return the file listing."""
    rows = materialize(flag_number_mismatch(detail))
    is_mismatch = col("invoice_number_mismatch")
    sheet = Sheet(
        ALL_INVOICES.title,
        rows,
        DETAIL_COLUMNS,
        date_order(),
        is_mismatch,
        NUMBER_COLUMNS,
    )
    return write_workbooks(
        [sheet], folder, month_label(report_date()), rows_per_workbook
    )


def summarise_workbooks(listing: DataFrame) -> DataFrame:
    """Read back the monthly workbooks and return counts and totals per month."""

    def sum_column(column: str) -> Column:
        return sum_or_zero(get("cells", DETAIL_COLUMNS.index(column)).cast("double"))

    rows = read_sheet_rows(listing, len(DETAIL_COLUMNS))
    corrupt_file_error = raise_error(concat_ws(": ", "file_path", "error"))
    rows = rows.filter(
        when(col("error").isNull(), col("row_no") > 1).otherwise(corrupt_file_error)
    )
    is_red = col("red_columns") == lit(
        [DETAIL_COLUMNS.index(name) + 1 for name in NUMBER_COLUMNS]
    )
    return rows.groupBy(
        substring_index("file_path", "/", 1).cast("date").alias("month_start")
    ).agg(
        count_if(col("row_no") == col("last_row")).alias("workbook_count"),
        count("*").alias("row_count"),
        count_if(is_red).alias("red_rows"),
        sum_column("tally_gross_total").alias("ledger_total"),
        sum_column("gst_invoice_value").alias("portal_total"),
    )


def review_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full reconciliation as workbooks partitioned by month and return a monthly summary of the output."""
    folder = Warehouse(spark, out_dir).new_folder("review_workbooks")
    return summarise_workbooks(
        write_monthly_workbooks(all_invoices(*read_feeds(spark, data_dir)), folder)
    )
