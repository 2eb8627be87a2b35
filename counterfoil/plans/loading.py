"""Load the two export folders into the staging tables.

Each file is decoded once. Input that can't be staged is written to a quarantine table with its file
path, so a corrupt download neither fails the run nor is silently dropped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from counterfoil.operators.frames import union_all
from counterfoil.schemas import LEDGER, PORTAL
from counterfoil.session import run_concurrently
from counterfoil.sources import exports, ledger_xlsx, portal_csv
from counterfoil.sources.archive import restore_feed
from counterfoil.storage.scratch import materialize, scratch_scope
from counterfoil.storage.tables import Warehouse

PORTAL_STAGING = "gst_invoices"
LEDGER_STAGING = "tally_invoices"
QUARANTINED_RECORDS = "quarantined_portal_records"
QUARANTINED_WORKBOOKS = "quarantined_workbooks"
QUARANTINED_ROWS = "quarantined_rows"


@scratch_scope()
def load_portal_folder(
    folder: str, warehouse: Warehouse, label: str | None = None
) -> DataFrame:
    """Overwrite the portal staging table from a folder of CSV exports, and return it."""
    records_df = materialize(portal_csv.read_folder_records(warehouse.spark, folder))
    warehouse.store(QUARANTINED_RECORDS, portal_csv.get_rejected_records(records_df))
    return warehouse.store(PORTAL_STAGING, portal_csv.staged_rows(records_df), label)


@scratch_scope()
def load_ledger_folder(
    folder: str, warehouse: Warehouse, label: str | None = None
) -> DataFrame:
    """Overwrite the ledger staging table from a folder of workbooks, and return it."""
    files_df = exports.list_exports(warehouse.spark, folder, exports.LEDGER_EXTENSION)
    sheet_rows_df = materialize(ledger_xlsx.read_workbooks(files_df))
    warehouse.store(
        QUARANTINED_WORKBOOKS, ledger_xlsx.get_rejected_workbooks(sheet_rows_df)
    )
    return warehouse.store(
        LEDGER_STAGING, ledger_xlsx.extract_staging_rows(sheet_rows_df), label
    )


def list_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that a run would load from the two archived export folders, with their sizes."""

    def list_feed_files(feed: str, extension: str) -> DataFrame:
        files_df = exports.list_exports(
            spark, restore_feed(spark, data_dir, feed), extension
        )
        return files_df.select(lit(feed).alias("feed"), "file_path", "size_bytes")

    extensions = {PORTAL: exports.PORTAL_EXTENSION, LEDGER: exports.LEDGER_EXTENSION}
    return union_all(
        run_concurrently(
            spark, [partial(list_feed_files, *args) for args in extensions.items()]
        )
    )


def load_portal_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archived portal exports into the staging table, one row per record after each file's preamble."""
    return load_portal_folder(
        restore_feed(spark, data_dir, PORTAL), Warehouse(spark, out_dir)
    )


def load_ledger_xlsx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archived ledger workbooks into the staging table, one row per sheet row between header and footer."""
    return load_ledger_folder(
        restore_feed(spark, data_dir, LEDGER), Warehouse(spark, out_dir)
    )
