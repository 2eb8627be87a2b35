"""Streaming ingestion of portal exports from a watched folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, concat, lit

from counterfoil.operators.frames import union_all
from counterfoil.operators.staging import clean_portal
from counterfoil.operators.validation import unreadable_rows
from counterfoil.schemas import INVOICE_VERSION_KEYS, PORTAL, PORTAL_FIELDS
from counterfoil.sources import portal_csv
from counterfoil.sources.archive import restore_files
from counterfoil.sources.batches import by_year
from counterfoil.sources.exports import PORTAL_EXTENSION, list_exports, scan_exports
from counterfoil.sources.tables import read_table
from counterfoil.storage import files
from counterfoil.storage.scratch import materialize
from counterfoil.storage.tables import Table, Warehouse
from counterfoil.streaming.base import FILE_SOURCE_OPTIONS, StreamJob

LINE_SCHEMA = "file_path string, record_no bigint, gstin string, number string, invoice_date date, total double"


def read_export_stream(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Stream each natively readable file in ``folder`` with its content, plus one heartbeat row per micro-batch.

    Spark's file source ignores some file names, so those files would never trigger a batch without the heartbeats.
    """
    file_stream = scan_exports(
        spark, spark.readStream.options(**FILE_SOURCE_OPTIONS), folder, extension
    )
    heartbeats = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    combined = union_all(
        [file_stream.filter(portal_csv.is_natively_readable(spark)), heartbeats]
    )
    return combined.select(
        "file_path", "content", lit(files.qualify_uri(spark, folder)).alias("folder")
    )


class PortalIngestJob(StreamJob):
    """Appends the valid records of each new export to ``portal_records``, and quarantines the rest.

    Each batch also fetches the new exports that the stream skips because of their name or size. It first
    records which files it has claimed, so that a replay processes the same ones.
    """

    name = "portal_ingest"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._records = warehouse.table("portal_records")
        self._claimed = warehouse.table("fetched_portal_files")
        self.quarantine = warehouse.table("rejected_portal_records")

    def transform(self, file_stream: DataFrame) -> DataFrame:
        return file_stream

    def store(self, batch: DataFrame, label: str) -> None:
        streamed_files = batch.dropna(subset="file_path")
        folder = batch.agg(F.max("folder")).first()[0]
        if folder is None:
            return
        if label not in self._claimed.labels():
            unclaimed = self._unclaimed(folder)
            if unclaimed.isEmpty() and streamed_files.isEmpty():
                return
            self._claimed.append(unclaimed.withColumn("batch", lit(label)), label)
        claimed = self._claimed.read().filter(col("batch") == label)
        fetched_dfs = [] if claimed.isEmpty() else [portal_csv.read_records(claimed)]
        for table, df in self._rows_by_table(
            materialize(
                union_all([portal_csv.parse_files(streamed_files), *fetched_dfs])
            )
        ):
            table.append(df, label)

    def read(self) -> DataFrame:
        return self._records.read(if_unwritten=LINE_SCHEMA)

    def _unclaimed(self, folder: str) -> DataFrame:
        spark = self.warehouse.spark
        skipped_files = list_exports(spark, folder, PORTAL_EXTENSION).filter(
            ~portal_csv.is_natively_readable(spark)
        )
        return skipped_files.join(
            self._claimed.read(if_unwritten="file_path string"),
            "file_path",
            "left_anti",
        )

    def _rows_by_table(self, records: DataFrame) -> list[tuple[Table, DataFrame]]:
        staged = portal_csv.staged_rows(records)
        unparseable = unreadable_rows(staged, PORTAL).select(
            "file_path",
            "record_no",
            array(*PORTAL_FIELDS).alias("fields"),
            concat(
                lit("unreadable_"), array_join("problems.field_name", "_and_")
            ).alias("reason"),
        )
        return [
            (
                self.quarantine,
                union_all([portal_csv.get_rejected_records(records), unparseable]),
            ),
            (
                self._records,
                clean_portal(staged).select(
                    "file_path", "record_no", *INVOICE_VERSION_KEYS
                ),
            ),
        ]


def stream_portal_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the archived portal exports into a watched folder, oldest first, and ingest each once as typed lines."""
    warehouse = Warehouse(spark, out_dir)
    job = PortalIngestJob(warehouse)
    folder = warehouse.path("portal_exports")
    files.make_folder(folder)
    for _, yearly_files in by_year(
        read_table(spark, data_dir, "portal_files"), "modified_at"
    ):
        restore_files(yearly_files, folder)
        job.catch_up(read_export_stream(spark, folder, PORTAL_EXTENSION))
    return job.read()
