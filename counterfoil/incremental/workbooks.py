"""Incrementally load the ledger workbooks that have landed since the last load."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from counterfoil.plans.loading import LEDGER_STAGING
from counterfoil.sources import ledger_xlsx
from counterfoil.sources.archive import restore_files
from counterfoil.sources.batches import by_year
from counterfoil.sources.exports import LEDGER_EXTENSION, list_exports
from counterfoil.sources.tables import read_table
from counterfoil.storage import files
from counterfoil.storage.scratch import materialize, scratch_scope
from counterfoil.storage.tables import Warehouse

MANIFEST_SCHEMA = "file_path string, batch_year bigint, status string, row_count bigint"


class WorkbookLoader:
    """Appends rows from new workbooks to the staging table and tracks processed files in a manifest.

    A load writes its list of claimed files, appends their rows, then records them in the manifest,
    using one commit label as the idempotency key. If it fails midway, the next load completes that
    same claim before listing new files, so each row is appended exactly once.
    """

    def __init__(self, folder: str, warehouse: Warehouse):
        self.folder = folder
        self.spark = warehouse.spark
        self.staging = warehouse.table(LEDGER_STAGING)
        self._claim = warehouse.table("claimed_workbooks")
        self._manifest = warehouse.table("workbook_manifest")

    def manifest(self) -> DataFrame:
        """Return one row per processed file, with its batch year, load status and row count."""
        return self._manifest.read(if_unwritten=MANIFEST_SCHEMA)

    @scratch_scope()
    def load(self, batch_year: int | None = None) -> None:
        """Load workbooks not yet in the manifest and record them under ``batch_year`` (default: the current year)."""
        self._finish_claim()
        listing = list_exports(self.spark, self.folder, LEDGER_EXTENSION)
        new_files = listing.join(self.manifest(), "file_path", "left_anti")
        if not new_files.isEmpty():
            year = lit(batch_year or datetime.now(UTC).year).cast("bigint")
            self._claim.replace(
                new_files.withColumn("batch_year", year), uuid.uuid4().hex
            )
            self._finish_claim()

    def _finish_claim(self) -> None:
        for label in set(self._claim.labels()) - set(self._manifest.labels()):
            claimed_files = self._claim.read()
            sheet_rows = materialize(ledger_xlsx.read_workbooks(claimed_files))
            staging_rows = ledger_xlsx.extract_staging_rows(sheet_rows)
            self.staging.append(staging_rows, label)
            manifest_rows = (
                claimed_files.join(
                    staging_rows.groupBy("file_path").count(), "file_path", "left"
                )
                .join(
                    ledger_xlsx.get_rejected_workbooks(sheet_rows), "file_path", "left"
                )
                .select(
                    "file_path",
                    "batch_year",
                    when(col("error").isNull(), "loaded")
                    .otherwise("unreadable")
                    .alias("status"),
                    coalesce("count", lit(0)).alias("row_count"),
                )
            )
            self._manifest.append(manifest_rows, label)


def incremental_workbook_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore archived workbooks in yearly batches, load each batch incrementally, and return the manifest."""
    warehouse = Warehouse(spark, out_dir)
    loader = WorkbookLoader(warehouse.new_folder("ledger_exports"), warehouse)
    files.make_folder(loader.folder)
    for year, batch in by_year(
        read_table(spark, data_dir, "ledger_files"), "modified_at"
    ):
        restore_files(batch, loader.folder)
        loader.load(year)
    # Run a final load to pick up any files that landed in the meantime.
    loader.load()
    return loader.manifest()
