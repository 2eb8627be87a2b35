"""File-level data quality checks on the exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from counterfoil.functions.amounts import parse_amount, sum_or_zero
from counterfoil.functions.dates import parse_ledger_date
from counterfoil.operators.joins import join_lookup, tiled_join
from counterfoil.schemas import LEDGER, PORTAL, PORTAL_FIELDS
from counterfoil.sources.archive import restore_feed
from counterfoil.sources.exports import LEDGER_EXTENSION, list_exports
from counterfoil.sources.ledger_xlsx import FIRST_DATA_ROW, read_workbooks
from counterfoil.sources.portal_csv import read_portal_csv
from counterfoil.storage.scratch import materialize

FOOTER_TOLERANCE = 1


def _group_shared_records(file_records: DataFrame) -> DataFrame:
    """Group records that occur in the same set of files: one row per ``group`` and file, with a ``records`` count.

    This lets files be paired once per group instead of once per record, which matters when a large export was
    downloaded many times. A set of files is identified by its size and a 128-bit fingerprint.
    """
    fingerprint = struct(
        count("*").alias("files"),
        *(
            bit_xor(xxhash64(lit(salt), "file_path")).alias(salt)
            for salt in ("low", "high")
        ),
    )
    shared_records = (
        file_records.groupBy("record")
        .agg(fingerprint.alias("group"))
        .filter(col("group.files") > 1)
    )
    groups = shared_records.groupBy("group").agg(
        F.min("record").alias("record"), count("*").alias("records")
    )
    return join_lookup(file_records, groups, ["record"], "inner").drop("record")


def find_file_overlaps(portal_rows: DataFrame) -> DataFrame:
    """Return each pair of portal files that share a record with an invoice number, and the extent of the overlap."""
    rows_with_number = portal_rows.filter(col("number") != "")
    file_records = materialize(
        rows_with_number.select(
            "file_path", struct(*PORTAL_FIELDS).alias("record")
        ).distinct()
    )
    record_counts = file_records.groupBy("file_path").agg(count("*").alias("size"))
    group_files = materialize(
        join_lookup(_group_shared_records(file_records), record_counts, ["file_path"])
    )

    left = group_files.withColumnsRenamed({"file_path": "file_a", "size": "size_a"})
    right = group_files.withColumnsRenamed(
        {"file_path": "file_b", "size": "size_b"}
    ).drop("records")
    overlap_kind = (
        when(col("shared_count") == greatest("size_a", "size_b"), "same")
        .when(col("shared_count") == least("size_a", "size_b"), "contained")
        .otherwise("partial")
    )
    return (
        tiled_join(left, right, ["group"])
        .filter(col("file_a") < col("file_b"))
        .groupBy("file_a", "file_b", "size_a", "size_b")
        .agg(F.sum("records").alias("shared_count"))
        .withColumn("overlap_kind", overlap_kind)
    )


def overlapping_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived portal exports that are duplicates of each other or contain some of the same invoices."""
    return find_file_overlaps(
        read_portal_csv(spark, restore_feed(spark, data_dir, PORTAL))
    )


def check_footer_totals(sheet_rows: DataFrame) -> DataFrame:
    """Compare the sum of each workbook's data rows with the total in its last row.

    Amounts are summed as decimals, so the result does not depend on row order.
    """
    is_footer = col("row_no") == col("last_row")
    amount = parse_amount("gross_total").cast("decimal(28,12)")
    workbook_totals = (
        sheet_rows.filter(col("row_no") >= FIRST_DATA_ROW)
        .groupBy("file_path")
        .agg(
            count_if(~is_footer).alias("loaded_rows"),
            sum_or_zero(amount, ~is_footer).alias("rows_total"),
            F.max(when(is_footer, amount)).alias("footer_total"),
            bool_or(is_footer & parse_ledger_date("date").isNotNull()).alias(
                "footer_is_invoice"
            ),
        )
    )
    status = (
        when(col("footer_is_invoice"), "invoice_dropped")
        .when(col("footer_total").isNull(), "no_total")
        .when(
            F.abs(col("rows_total") - col("footer_total")) <= FOOTER_TOLERANCE,
            "balanced",
        )
        .otherwise("differs")
    )
    total_cols = [col(name).cast("double") for name in ("rows_total", "footer_total")]
    return workbook_totals.select(
        "file_path", "loaded_rows", *total_cols, status.alias("status")
    )


def workbook_footer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived workbook against its footer total, and flag those whose last row is an invoice."""
    listing = list_exports(
        spark, restore_feed(spark, data_dir, LEDGER), LEDGER_EXTENSION
    )
    return check_footer_totals(read_workbooks(listing))
